"""Chunked encoding against the tokenizer itself, on texts made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakeferry.llm import bpe
from lakeferry.llm.packing import read_vocabulary

PARTS = ["a", "b", " ", "  ", "\n", "'s", "'", "é", " ", "　", "日本", "😀", "<|endoftext|>", "<|endof", "text|>", "12", "...", "\t", " a", "\x1c", "\r\n"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(name="byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    passage = " ".join(rng.choice(["The", "river", "runs", "past", "old", "mills,", "and"]) for _ in range(900))
    mixed = ["".join(rng.choices(PARTS, k=rng.randrange(3000))) for _ in range(60)]
    return mixed + ["", " ", passage, passage, "Before it. " + passage, passage + "and after", "a" * 50000, "é" * 30000, " " * 40000, "x y" * 20000, "日本語" * 9000]


def test_chunks_give_the_tokens_of_whole_texts(vocabulary, texts, monkeypatch):
    for remembered in (bpe.REMEMBERED_BYTES, 1000):
        monkeypatch.setattr(bpe, "REMEMBERED_BYTES", remembered)
        chunked = bpe.ChunkedBpe(vocabulary)
        for i in range(0, len(texts), 7):
            for text, ids in zip(texts[i:], chunked.encode(texts[i:i + 7])):
                assert ids.tolist() == chunked.tokenizer.encode(text, add_special_tokens=False).ids


def test_shared_passages_are_encoded_once(vocabulary, texts):
    chunked = bpe.ChunkedBpe(vocabulary)
    passage = texts[62]
    chunked.encode([passage])
    before = len(chunked.known)
    chunked.encode(["Other words come first. " + passage])
    assert before > 5 and len(chunked.known) <= before + 2


def test_columns_round_trip(spark, vocabulary, texts):
    rows = [(i, t, [0]) for i, t in enumerate([*texts, None, texts[0]])]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>")
    got = table.withColumn("ids", bpe.encode(F.col("text"), vocabulary)).withColumn("back", bpe.decode(F.col("ids"), vocabulary)).collect()
    assert all(r.back == r.text and (r.ids is None) == (r.text is None) for r in got) and len(got) == len(rows)
    lone = spark.createDataFrame([([447],), ([50256, 220],), ([],)], "ids array<int>")
    library = bpe.Tokenizer.from_str(vocabulary)
    assert [r.t for r in lone.select(bpe.decode(F.col("ids"), vocabulary).alias("t")).collect()] == [
        library.decode(x, skip_special_tokens=False) for x in ([447], [50256, 220], [])]
    assert table.limit(0).select(bpe.encode(F.col("text"), vocabulary)).count() == 0
