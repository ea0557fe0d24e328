"""Language-model scores by prediction by partial matching, beside a smoothed word-frequency score.

The model is a trie of byte contexts, five bytes deep, whose counts come from
all training texts.  A symbol that a context has not seen costs an escape and
is looked up in the next shorter context, where the symbols already ruled out
no longer count.  A symbol's probability depends only on it and the five bytes
before, its phrase.  So each distinct phrase of the scored texts gets its
probability once, and a text's code length is a sum over its phrases.

Neither phrases nor tokens have a bound.  Those that make up a fixed share of
all occurrences are broadcast, so their number is bounded whatever the size of
the corpus; the rest, about as large a part of any corpus, meet their values in
a join.  Only the text's number and the key go there; the sums over a text's
frequent phrases and tokens wait aside.

Repeated rows are scored each on its own, also where rows share an id but not a
text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.arrow_text import LOWER, SPACED, annotate, slices, split_words, text_bytes
from barlake.sources.lake import materialize

#: Bytes of context.
DEPTH = 5
#: A token or phrase is broadcast with its value if at least one in so many occurrences is its own.  So there are never
#: more than this, at 16 bytes each; word frequencies fall so steeply that a tenth is usual.
BROADCAST_SHARE = 16_000_000
#: Distinct tokens, or phrases, that a counting task holds before it passes them on.
HELD_TOKENS = 2_000_000
#: The byte after each text, which UTF-8 never uses; it also fills the context at a text's start.
END = 0xFF
#: The key of the end in token counts; the keys of other tokens are odd.
END_TOKEN = 0
#: Phrases whose probabilities a task works out at a time, at least.
PHRASES = 500_000


def symbols(texts: pa.Array, depth: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The code ``context * 256 + symbol`` of every byte and end, and the index of each text's first (and one more)."""
    data, at = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.binary()), bytes([END] * depth), b""))
    data = np.concatenate([np.full(depth, END, np.uint8), LOWER[data]]).astype(np.int64)
    codes = data[depth:].copy()
    for k in range(depth):
        codes |= data[k:k + len(codes)] << 8 * (depth - k)
    own = np.ones(len(codes), bool)
    for k in range(1, depth):
        own[at[1:] - k] = False  # all ENDs after the first are context only
    return codes[own], at - (depth - 1) * np.arange(len(at))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys_, where = np.unique(np.concatenate(keys), return_inverse=True)
    return keys_, np.bincount(where, np.concatenate(counts), len(keys_)).astype(np.int64)


def corpus_counts(docs: DataFrame, kinds: str = "ws") -> DataFrame:
    """(kind, key, n): how often each token ('w') and each phrase ('s') occurs in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {k: ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)]) for k in kinds}

        def passed(limit: int) -> Iterator[pa.RecordBatch]:
            for kind, (keys, counts) in held.items():
                keys[:], counts[:] = ([x] for x in _summed(keys, counts))
                if len(keys[0]) > limit:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([kind] * len(keys[0])), pa.array(keys[0]), pa.array(counts[0])], ["kind", "key", "n"])
                    keys[:], counts[:] = [keys[0][:0]], [counts[0][:0]]

        for batch in batches:
            for part in slices(batch, lambda b: b.column(0)):
                texts = part.column(0)
                for kind in kinds:
                    codes = symbols(texts, DEPTH)[0] if kind == "s" else np.append(
                        token_keys(texts)[0], np.full(len(texts), END_TOKEN))
                    keys, counts = np.unique(codes, return_counts=True)
                    held[kind][0].append(keys.astype(np.int64))
                    held[kind][1].append(counts)
                if max(sum(map(len, keys)) for keys, _ in held.values()) > 2 * HELD_TOKENS:
                    yield from passed(HELD_TOKENS)
        yield from passed(0)

    return docs.select("text").mapInArrow(count, "kind string, key long, n long").groupBy("kind", "key").agg(
        F.sum("n").alias("n"))


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for every token of the texts, and the index of each text's first."""
    words = split_words(texts, SPACED)
    return (words.hash | np.uint64(1)).view(np.int64), words.first


class ByteModel:
    """Counts and log10 probabilities of a byte after two others."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        contexts, row = np.unique(codes >> 8, return_inverse=True)
        after_two = np.zeros((len(contexts), 256), np.float32)
        after_two[row, codes & 255] = counts
        after_one = np.zeros((256, 256))
        np.add.at(after_one, contexts & 255, after_two)
        alone = after_one.sum(0)
        # Contexts of one byte have the first rows, and stand in for those of two bytes that were never seen.
        self.place = np.arange(1 << 16) & 255
        self.place[contexts] = 256 + np.arange(len(contexts))
        self.after_two = after_two
        self.table = np.empty((256 + len(contexts), 256), np.float32)
        self.table[:256] = np.log10(mixed(after_one, alone))
        for k in range(0, len(contexts), 4096):
            own = after_two[k:k + 4096]
            self.table[256 + k:256 + k + len(own)] = np.log10(mixed(own, after_one[contexts[k:k + 4096] & 255], alone))

    def phrases(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 probabilities of phrases, which include all that training has after the same three bytes.

        Whatever a context has seen, its shorter contexts have seen too.  So
        the symbols that one rules out are those of the next longer one, and
        each level follows from the one before.
        """
        row, symbol = self.place[codes >> 8 & 0xFFFF], codes & 255
        chance = 10.0 ** self.table[row, symbol]
        rows, where = np.unique(row, return_inverse=True)
        after = np.zeros((len(rows), 256), np.float32)
        after[rows >= 256] = self.after_two[rows[rows >= 256] - 256]
        n, total, distinct = after[where, symbol], after.sum(1, dtype=np.float64)[where], (after > 0).sum(1)[where]
        for depth in range(3, DEPTH + 1):
            own, first, phrase = np.unique(codes & (1 << 8 * (depth + 1)) - 1, return_index=True, return_inverse=True)
            times = np.bincount(phrase, counts, len(own))
            context = np.unique(own >> 8, return_inverse=True)[1]
            per_context = lambda x: np.bincount(context, x)[context][phrase]
            own_total, own_distinct = per_context(times), per_context(times > 0)
            # What the shorter context holds besides the symbols of this one.
            free = distinct - own_distinct
            left = total - per_context(np.where(times > 0, n[first], 0)) + free
            escape = own_distinct / np.maximum(own_total + own_distinct, 1)
            further = chance * (total + distinct) / np.maximum(distinct, 1) * np.where(left > 0, free / np.maximum(left, 1), 1)
            escaped = escape * np.where(n > 0, n / np.maximum(left, 1), further)
            seen = times[phrase] / np.maximum(own_total + own_distinct, 1)
            chance = np.where(own_total > 0, np.where(seen > 0, seen, escaped), chance)
            n, total, distinct = times[phrase], own_total, own_distinct
        return np.log10(chance)


def phrase_values(training: DataFrame, scored: DataFrame) -> DataFrame:
    """(key, n, value): each phrase of ``scored`` (key, n) with its log10 probability by the counts of ``training`` (key, n)."""
    short = training.groupBy(F.col("key").bitwiseAND(0xFFFFFF).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    model = training.sparkSession.sparkContext.broadcast(ByteModel(short.column("key").to_numpy(), short.column("n").to_numpy()))
    both = training.select("key", F.col("n").alias("seen"), F.lit(0).cast("long").alias("n")).union(
        scored.select("key", F.lit(0).cast("long"), "n")).groupBy("key").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n"))
    near = F.shiftright("key", 8).bitwiseAND(0xFFFFFF)

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(key: np.ndarray, seen: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            out = model.value.phrases(key, seen)
            asked = n > 0
            return pa.RecordBatch.from_arrays([pa.array(x[asked]) for x in (key, n, out)], ["key", "n", "value"])

        held, size = [], 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            size += batch.num_rows
            if size >= PHRASES:
                rows = [np.concatenate(c) for c in zip(*held)]
                after = rows[0] >> 8 & 0xFFFFFF
                whole = int(np.searchsorted(after, after[-1]))  # the last context may go on
                if whole:
                    yield done(*(c[:whole] for c in rows))
                held, size = [[c[whole:] for c in rows]], size - whole if whole else 0
        if held:
            yield done(*(np.concatenate(c) for c in zip(*held)))

    return both.repartition(near).sortWithinPartitions(near).select("key", "seen", "n").mapInArrow(
        value, "key long, n long, value double")


def mixed(*levels: np.ndarray) -> np.ndarray:
    """Probabilities of 256 symbols from their counts in longer to shorter contexts.

    A context with ``t`` symbols in all, ``d`` of them distinct, gives a symbol
    its count over ``t + d`` and the escape ``d / (t + d)``.
    """
    shape = np.broadcast_shapes(*(x.shape for x in levels))
    out, ruled_out, left = np.zeros(shape), np.zeros(shape, bool), np.ones((*shape[:-1], 1))
    for counts in levels:
        own = np.where(ruled_out, 0, counts)
        total, distinct = own.sum(-1, keepdims=True), (own > 0).sum(-1, keepdims=True)
        out += left * own / np.maximum(total + distinct, 1)
        left = left * np.where(distinct > 0, distinct / np.maximum(total + distinct, 1), 1)
        ruled_out |= own > 0
    return out + left * ~ruled_out / np.maximum((~ruled_out).sum(-1, keepdims=True), 1)


class Frequent:
    """Values of the most frequent tokens or phrases, sorted by key; none is 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Each key's value, 0 for the others."""
        if not len(self.keys):
            return np.zeros(len(keys), self.values.dtype)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], 0)


def frequent(tokens: DataFrame, one_in: int) -> tuple[DataFrame, DataFrame]:
    """``tokens`` (key, n) split into those that make up at least one in ``one_in`` of all occurrences, and the rest."""
    least = (tokens.agg(F.sum("n")).first()[0] or 0) / one_in
    return tokens.filter(F.col("n") >= least), tokens.filter(F.col("n") < least)


def score_documents(docs: DataFrame, training: DataFrame, one_in: int = BROADCAST_SHARE) -> DataFrame:
    """Scores of each text in ``docs`` (doc_id, text) by what the texts of ``training`` hold.

    Returns doc_id, n_tokens, n_known (tokens that training has), train_tokens,
    base_score and score, a row for each row of ``docs``.  A token is a run of
    characters other than ASCII white space after lower-casing A-Z, and the end
    of a text is one more; a null text has the end only.  ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over tokens, for a token seen c times among N
    with V distinct; ``score`` is the log10 probability by
    partial matching.
    """
    spark = docs.sparkSession
    counts = materialize(corpus_counts(training))
    tokens = counts.filter("kind = 'w'").select("key", "n")
    total, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = tokens.filter(F.col("key") == END_TOKEN).first()
    closed = ends.n if ends else 0
    common, rare = frequent(tokens, one_in)
    phrases = materialize(phrase_values(counts.filter("kind = 's'").select("key", "n"), corpus_counts(docs, "s").select("key", "n")))
    usual, unusual = frequent(phrases, one_in)
    arrays = lambda df, *names: [x.to_numpy() for x in df.select(*names).toArrow().columns]
    model = spark.sparkContext.broadcast((Frequent(*arrays(usual, "key", "value")), Frequent(*arrays(common, "key", "n"))))

    def found(texts: pa.Array) -> dict[str, object]:
        likely, known = model.value
        keys, first = token_keys(texts)
        distinct_, where = np.unique(keys, return_inverse=True)
        c = known.of(distinct_)[where]
        upto = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
        unknown = np.flatnonzero(c == 0)
        at = np.searchsorted(unknown, first).astype(np.int32)
        codes, begins = symbols(texts, DEPTH)
        distinct_, where = np.unique(codes, return_inverse=True)
        value = likely.of(distinct_)[where]
        missing = np.flatnonzero(value == 0)
        begun = np.searchsorted(missing, begins).astype(np.int32)
        return {"n_tokens": np.diff(first) + 1, "n_known": upto(c > 0) + (closed > 0),
                "base": upto(np.log10(c + 1)) + np.log10(closed + 1), "score": np.add.reduceat(value, begins[:-1]),
                "rest": pa.ListArray.from_arrays(pa.array(at), pa.array(keys[unknown])),
                "phrases": pa.ListArray.from_arrays(pa.array(begun), pa.array(codes[missing] << 2 | 2))}

    kinds = "n_tokens long, n_known long, base double, score double, rest array<long>, phrases array<long>"
    each = materialize(annotate(docs.select("doc_id", "text"), found, kinds).select(
        F.monotonically_increasing_id().alias("at"), "row.doc_id", "found.*"))
    # Tokens have odd keys, and phrases those that leave 2 when divided by 4.
    values = rare.select("key", "n", F.lit(0.0).alias("value")).union(
        unusual.select(F.shiftleft("key", 2).bitwiseOR(2), F.lit(None).cast("long"), "value"))
    rest = each.select("at", F.explode(F.concat("rest", "phrases")).alias("key")).join(values, "key").groupBy("at").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"), F.sum("value").alias("more_score"))
    none = F.lit(0.0)
    return each.drop("rest", "phrases").join(rest, "at", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", none) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
         ).alias("base_score"), (F.col("score") + F.coalesce("more_score", none)).alias("score"))
