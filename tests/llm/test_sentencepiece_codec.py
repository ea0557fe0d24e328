"""Encoding through the chunk table gives what the library gives for the whole text."""

from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from barlake.llm import sentencepiece_codec as codec

#: Made-up texts with unusual white space, markers, bytes and lengths.
ODD = ["", None, " ", "  ", "a", " a", "a ", "a  b", "\n\n a", "▁", "▁▁a b", "a▁b", "x\x00y", "日本語 テキスト", "🙂🙂 🙂",
       "</s> <s> <unk>", "a\n   b", "é é ", " " * 50 + "x", "<0x41>", "word " * 5000, "x" * 20000, "a", "a"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=codec.model_file())


def texts():
    draw = random.Random(3)
    return ODD + ["".join(draw.choice("ab é\n▁\t. 🙂") for _ in range(draw.randint(0, 30))) for _ in range(300)]


def test_ids_equal_the_library(documents, library):
    got = codec.encode_documents(documents(texts()), codec.model_file()).select("row.doc_id", "found.ids").collect()
    assert len(got) == len(texts())
    for doc_id, ids in got:
        assert ids == library.encode(texts()[doc_id] or "", add_eos=True)


def test_digests_equal_the_library(documents, library):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    docs = documents(texts()).withColumn("found", F.lit("taken")).withColumn("n_tokens", F.lit(-1))
    for row in codec.digest_round_trip(docs, codec.model_file()).select("row.doc_id", "found.*").collect():
        ids = library.encode(texts()[row.doc_id] or "", add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha(" ".join(map(str, ids)))
        assert row.decoded_sha256 == sha(library.decode(ids))


def test_a_full_table_starts_again(documents, library, monkeypatch):
    monkeypatch.setattr(codec, "TABLE_WORDS", 5)
    model = codec.ChunkCodec(codec.model_file())
    import pyarrow as pa

    for text in ("one two three four", "two five six seven eight", "one nine"):
        places, _ = model.chunks(pa.array([text]))
        assert model.ids.take(places)[0].tolist() == library.encode(text)


def test_no_rows(documents):
    assert codec.digest_round_trip(documents([]), codec.model_file()).count() == 0
