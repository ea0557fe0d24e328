"""SentencePiece encoding and decoding through a table of distinct chunks.

In a model whose pieces hold the whitespace marker only at their start, no
merge crosses from a word into the next marker.  A text is then the sequence
of its marked words, each with the ids it would have alone.  A task keeps a
table of marked words, segments each distinct word once, and joins the ids
back by position.  The table starts again when it is full, so a task's memory
does not grow with the corpus.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlake.llm.arrow_text import annotate, hash_runs, join_runs, text_bytes

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Distinct words that a task's table holds at most, apart from those of the texts at hand.
TABLE_WORDS = 600_000


class Runs:
    """Sequences of different lengths in one array."""

    def __init__(self, data: np.ndarray, size: np.ndarray):
        self.data, self.size, self.start = data, size, np.cumsum(size) - size

    def plus(self, other: Runs) -> Runs:
        return Runs(np.concatenate([self.data, other.data]), np.concatenate([self.size, other.size]))

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen sequences in one array, and the offset after each (0 first)."""
        size = self.size[which]
        return join_runs(self.data, self.start[which], size), np.concatenate([[0], np.cumsum(size)])

    @staticmethod
    def of(texts: list[str]) -> Runs:
        data, at = text_bytes(pa.array(texts, pa.string()))
        return Runs(data, np.diff(at))


class ChunkCodec:
    """A model and its table of marked words: their ids, the ids as text, and the text decoded from them."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("the model has pieces that cross a whitespace marker")
        if self.model.encode("a  b ") == self.model.encode("a b"):
            raise ValueError("the model rewrites whitespace")
        self.end = self.model.eos_id()
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of the words
        self.place = np.zeros(0, np.int64)  # where each is in the sequences below
        self.ids, self.written, self.decoded = (Runs(np.zeros(0, t), np.zeros(0, np.int64))
                                                for t in (np.int32, np.uint8, np.uint8))

    def add(self, hashes: np.ndarray, words: list[str]) -> None:
        # The model puts a marker before any text, which stands for the word's own first space.
        ids = self.model.encode([w[1:] for w in words], num_threads=1)
        decoded = [" " + text for text in self.model.decode(ids, num_threads=1)]
        ids = [x or [self.model.piece_to_id(MARKER)] for x in ids]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        self.place = np.concatenate([self.place, len(self.place) + np.arange(len(words))])
        self.known = np.concatenate([self.known, hashes])
        order = np.argsort(self.known, kind="stable")
        self.known, self.place = self.known[order], self.place[order]
        self.ids = self.ids.plus(Runs(np.fromiter((i for x in ids for i in x), np.int32, size.sum()), size))
        self.written = self.written.plus(Runs.of([" ".join(map(str, x)) + " " for x in ids]))
        self.decoded = self.decoded.plus(Runs.of(decoded))

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)

    def chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The table's places of all marked words in order, and the index of each text's first word."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), MARKER, " ")
        marked = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        data, at = text_bytes(marked)
        space = data == 0x20
        space[1:] &= data[:-1] != 0x20
        space[at[:-1][at[:-1] < at[1:]]] = True
        start = np.flatnonzero(space)
        end = np.append(start[1:], len(data))[:len(start)]
        distinct, first, where = np.unique(hash_runs(data, start, end), return_index=True, return_inverse=True)
        new = self.missing(distinct)
        if len(self.known) + new.sum() > TABLE_WORDS:
            self.clear()
            new[:] = True
        if new.any():
            own = first[new]
            self.add(distinct[new], [data[a:b].tobytes().decode() for a, b in zip(start[own], end[own])])
        return self.place[np.searchsorted(self.known, distinct)][where], np.searchsorted(start, at)


@lru_cache(maxsize=1)
def codec(model_path: str) -> ChunkCodec:
    return ChunkCodec(model_path)


def model_file(folder: str | None = None) -> str:
    """The model in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``row`` with ``found.ids``: the ids of each whole text and one end id.  A null or empty text has the end only."""

    def found(texts: pa.Array) -> dict[str, object]:
        model = codec(model_path)
        places, first = model.chunks(texts)
        ids, after = model.ids.take(places)
        ends = after[first]
        ids = np.insert(ids, ends[1:], model.end)
        return {"ids": pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(ids))}

    return annotate(docs, found, "ids array<int>")


def digest_round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """``row`` with the number of ids and SHA-256 digests of the ids and of the text decoded from them.

    The ids, end included, are written in decimal with single spaces.  A null
    text counts as empty.
    """

    def found(texts: pa.Array) -> dict[str, object]:
        model = codec(model_path)
        places, first = model.chunks(texts)
        counts = np.diff(np.concatenate([[0], np.cumsum(model.ids.size[places])])[first]) + 1
        written, decoded = ([data[a:b].tobytes() for a, b in zip(after[first], after[first[1:]])]
                            for data, after in (model.written.take(places), model.decoded.take(places)))
        end = str(model.end).encode()
        return {"n_tokens": counts, "ids_sha256": [hashlib.sha256(x + end).hexdigest() for x in written],
                "decoded_sha256": [hashlib.sha256(x[1:]).hexdigest() for x in decoded]}

    return annotate(docs, found, "n_tokens long, ids_sha256 string, decoded_sha256 string")
