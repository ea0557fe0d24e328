"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read each word's bytes, one from either end, and
every byte gets a probability for each language from both states.  A document
gets the mean over its bytes.  The states start anew at each word, so a word
that occurs many times is read once a batch, and neither memory nor result
depends on how long a text is.  The network is trained here in numpy by
backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.arrow_text import ALPHANUMERIC, Words, annotate, split_words

#: Whole texts of each language to learn from at most, taken by a checksum of their ids.
SAMPLE_TEXTS = 200
UNKNOWN = "und"
HIDDEN = 8
#: A longer word is read in pieces of so many bytes.
WORD_BYTES = 24
STEPS, BATCH, RATE = 800, 256, 0.02

LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False


def word_table(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of distinct word pieces (a row each), their lengths, and the row of every piece in the texts."""
    pieces = -(-(words.end - words.start) // WORD_BYTES)
    of = np.repeat(np.arange(len(words.start)), pieces)
    turn = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = words.start[of] + turn * WORD_BYTES
    length = np.minimum(words.end[of] - start, WORD_BYTES)
    _, first, where = np.unique(words.hash[of] + turn.astype(np.uint64), return_index=True, return_inverse=True)
    at = start[first, None] + np.arange(WORD_BYTES)
    inside = np.arange(WORD_BYTES) < length[first, None]
    table = np.where(inside, words.data[np.minimum(at, len(words.data) - 1)] if len(words.data) else 0, 0)
    return table, length[first], where


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Layer:
    """A gated recurrent layer; ``bytes_`` holds each byte's input to update gate, reset gate and new state."""

    bytes_: np.ndarray  # 256 x 3H
    gates: np.ndarray  # H x 2H
    new: np.ndarray  # H x H

    @classmethod
    def random(cls, draw: np.random.Generator) -> Layer:
        normal = lambda *shape: (draw.standard_normal(shape) * 0.2).astype(np.float32)
        return cls(normal(256, 3 * HIDDEN), normal(HIDDEN, 2 * HIDDEN), normal(HIDDEN, HIDDEN))

    def read(self, table: np.ndarray, kept: list | None = None) -> np.ndarray:
        """The state after each byte: steps x words x H.  ``kept`` gets what ``learn`` needs."""
        h = np.zeros((len(table), HIDDEN), np.float32)
        states = np.empty((table.shape[1], len(table), HIDDEN), np.float32)
        for t in range(table.shape[1]):
            x = self.bytes_[table[:, t]]
            gates = sigmoid(x[:, :2 * HIDDEN] + h @ self.gates)
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + (reset * h) @ self.new)
            if kept is not None:
                kept.append((h, gates, new))
            h = h + update * (new - h)
            states[t] = h
        return states

    def learn(self, table: np.ndarray, kept: list, loss: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, given that of every state."""
        out = [np.zeros_like(w) for w in (self.bytes_, self.gates, self.new)]
        back = np.zeros_like(loss[0])
        for t in reversed(range(table.shape[1])):
            h, gates, new = kept[t]
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            back = back + loss[t]
            to_new = back * update * (1 - new * new)
            to_reset_h = to_new @ self.new.T
            to_gates = np.concatenate([back * (new - h), to_reset_h * h], 1) * gates * (1 - gates)
            out[2] += (reset * h).T @ to_new
            out[1] += h.T @ to_gates
            out[0] += (table[:, t] == np.arange(256)[:, None]).astype(np.float32) @ np.concatenate([to_gates, to_new], 1)
            back = back * (1 - update) + to_reset_h * reset + to_gates @ self.gates.T
        return out


class Network:
    """Reads words from both ends and gives each byte a probability for each language."""

    def __init__(self, languages: list[str], seed: int = 1):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.layers = [Layer.random(draw), Layer.random(draw)]
        self.out = np.zeros((2 * HIDDEN + 1, len(languages)), np.float32)

    @staticmethod
    def turned(table: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The place of each byte when each word is read from its end; padding stays where it is."""
        t = np.arange(table.shape[1])
        return np.where(t < length[:, None], length[:, None] - 1 - t, t)

    def label(self, table: np.ndarray, length: np.ndarray, kept: tuple[list, list] | None = None
              ) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (steps x words x languages) and the joined states behind them."""
        turn = self.turned(table, length)
        rows = np.arange(len(table))
        ahead = self.layers[0].read(table, kept and kept[0])
        behind = self.layers[1].read(np.take_along_axis(table, turn, 1), kept and kept[1])[turn.T, rows]
        states = np.concatenate([ahead, behind, np.ones((*ahead.shape[:2], 1), np.float32)], 2)
        raw = states @ self.out
        p = np.exp(raw - raw.max(2, keepdims=True, initial=-1e30))
        return p / p.sum(2, keepdims=True), states

    def gradients(self, table: np.ndarray, length: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all bytes."""
        kept: tuple[list, list] = ([], [])
        p, states = self.label(table, length, kept)
        inside = (np.arange(table.shape[1])[:, None] < length)[:, :, None]
        wrong = (p - np.eye(len(self.languages), dtype=np.float32)[language]) * inside / inside.sum()
        loss = wrong @ self.out.T
        turn, rows = self.turned(table, length), np.arange(len(table))
        behind = np.zeros_like(loss[:, :, :HIDDEN])
        behind[turn.T, rows] = loss[:, :, HIDDEN:2 * HIDDEN]
        return [*self.layers[0].learn(table, kept[0], loss[:, :, :HIDDEN]),
                *self.layers[1].learn(np.take_along_axis(table, turn, 1), kept[1], behind),
                np.tensordot(states, wrong, ((0, 1), (0, 1)))]

    @property
    def weights(self) -> list[np.ndarray]:
        return [w for layer in self.layers for w in (layer.bytes_, layer.gates, layer.new)] + [self.out]

    def train(self, table: np.ndarray, length: np.ndarray, language: np.ndarray, weight: np.ndarray,
              steps: int = STEPS, seed: int = 1) -> None:
        """Adam over random batches of words, as many from each language, drawn by ``weight``."""
        draw = np.random.default_rng(seed)
        groups = [(own, np.cumsum(weight[own])) for k in range(len(self.languages)) if len(own := np.flatnonzero(language == k))]
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            rows = np.concatenate([own[np.searchsorted(upto, draw.integers(upto[-1], size=BATCH // len(groups) + 1), "right")]
                                   for own, upto in groups])
            width = length[rows].max()
            rate = RATE * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for w, g, m, v in zip(self.weights, self.gradients(table[rows, :width], length[rows], language[rows]), mean, square):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """The mean probability of each language over the bytes of each text's words; zeros without any."""
        words = split_words(texts, LETTERS)
        table, length, where = word_table(words)
        sums = np.zeros((len(table), len(self.languages)), np.float32)
        order = np.argsort(length, kind="stable")
        for k in range(0, len(order), 2048):  # words of like length together
            own = order[k:k + 2048]
            width = length[own[-1]]
            p, _ = self.label(table[own, :width], length[own])
            sums[own] = (p * (np.arange(width)[:, None] < length[own])[:, :, None]).sum(0)
        pieces = np.concatenate([[0], np.cumsum(-(-(words.end - words.start) // WORD_BYTES))])[words.first]
        upto = lambda x: np.diff(np.concatenate([np.zeros_like(x[:1]), np.cumsum(x, 0, dtype=np.float64)])[pieces], axis=0)
        return upto(sums[where]) / np.maximum(upto(length[where, None]), 1)


def sample(docs: DataFrame, texts: int) -> DataFrame:
    """Up to ``texts`` rows of each ``lang`` in ``docs``, by a checksum of their ids, in one pass for all languages."""
    counts = docs.groupBy("lang").count()
    order = F.crc32(F.concat(F.lit("sample"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    # A checksum below this limit is expected twice as often as needed, so few rows are left to rank.
    near = docs.join(F.broadcast(counts), "lang").filter(order <= 2.0 ** 33 * (texts + 50) / F.col("count"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id", "text"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= texts).select("lang", "text")


def learn(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Network:
    """A network for the languages that ``docs`` (doc_id, text, lang) names, from a bounded sample of whole texts of each.

    All texts of the sample weigh the same, however long they are.
    """

    def found(texts: pa.Array) -> dict[str, object]:
        out = []
        for i in range(len(texts)):
            table, length, where = word_table(split_words(texts.slice(i, 1), LETTERS))
            weight = np.bincount(where, minlength=len(table)) * 10 ** 9 // max(len(where), 1) + 1
            out.append([{"word": w[:n].astype(np.uint8).tobytes(), "weight": x} for w, n, x in zip(table, length, weight)])
        return {"words": out}

    known = docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    words = annotate(sample(known, sample_texts), found, "words array<struct<word:binary,weight:long>>")
    rows = (words.select("row.lang", F.explode_outer("found.words").alias("w")).groupBy("lang", "w.word")
            .agg(F.sum("w.weight").alias("weight")).orderBy("lang", "word").toArrow())
    languages = sorted(set(rows["lang"].to_pylist()))
    network = Network(languages)
    rows = rows.filter(pc.is_valid(rows["word"]))
    if len(rows):
        table = np.array([np.frombuffer(w.ljust(WORD_BYTES, b"\0"), np.uint8) for w in rows["word"].to_pylist()])
        language = np.searchsorted(languages, rows["lang"].to_pylist())
        network.train(table, pc.binary_length(rows["word"]).to_numpy(), language, rows["weight"].to_numpy())
    return network


def identify(docs: DataFrame, network: Network) -> DataFrame:
    """``row`` with ``found.lang`` and ``found.score``, from each whole text alone.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def found(texts: pa.Array) -> dict[str, object]:
        languages = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        p = shared.value.pool(texts)
        none = ~letters | (p.sum(1) == 0)
        best = np.where(none, len(languages) - 1, p.argmax(1) if p.shape[1] else 0)
        return {"lang": languages[best].tolist(),
                "score": np.where(none, 0, np.minimum(p.max(1, initial=0), 1)).astype(np.float64)}

    return annotate(docs, found, "lang string, score double")
