"""Byte-level BPE encoding that reuses the tokens of passages which documents share, and decoding.

A rolling hash over the bytes of a text says where it is cut, so a passage gives the same chunks wherever it stands,
and a task encodes each different chunk once. A cut may part what the tokenizer takes together. So the text around
every cut is encoded again, from the last place before it to the first place behind it where the tokens of the chunk
and those of the whole text agree for certain; a chunk without such a place is encoded again as a whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from lakeferry.llm.packing import read_vocabulary

#: Chunks have at least this many bytes, then end with a chance of 1 in `CHUNK_BYTES` at each byte, at most here.
LEAST_BYTES, CHUNK_BYTES, MOST_BYTES = 128, 512, 1 << 14
#: Texts that are handled at once, and words that are encoded as one text.
BATCH_TEXTS, JOIN_WORDS = 500, 1000
#: Bytes of chunks, and words, that a task remembers, about.
REMEMBERED_BYTES, REMEMBERED_WORDS = 1 << 24, 200_000

# Breaks: white space behind a visible character (1), and a mark behind a letter (2). No token spans these, and what
# follows is encoded alike after any text.
BEFORE, BEHIND = np.zeros((2, 256), np.uint8)
BEFORE[33:127] = 1
BEFORE[[*range(65, 91), *range(97, 123)]] = 3
BEHIND[[*b" \n"]] = 1
BEHIND[[*b"!),.:;?"]] = 2


def chunk_starts(data: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text start, set by the 32 bytes before each place; never inside a character."""
    if len(data) <= LEAST_BYTES:
        return [0]
    byte = np.frombuffer(data, np.uint8)
    rolling, factor = byte.astype(np.uint32) + np.uint32(1), 0x9E3779B1
    for width in (1, 2, 4, 8, 16):
        rolling[width:] += rolling[:-width] * np.uint32(factor)
        factor = factor * factor % 2**32
    whole = np.flatnonzero((byte[1:] & 0xC0) != 0x80) + 1  # places between characters
    wanted = whole[rolling[whole - 1] < 2**32 // CHUNK_BYTES]
    starts = [0]
    for place in [*wanted.tolist(), len(data)]:
        while place - starts[-1] > MOST_BYTES:
            starts.append(int(whole[np.searchsorted(whole, starts[-1] + MOST_BYTES - 3)]))
        if place - starts[-1] >= LEAST_BYTES and place < len(data):
            starts.append(place)
    return starts


class Chunk:
    """Tokens of a chunk, up to and from its first and last break: `head` and `tail` are the text outside of these."""
    __slots__ = ("ids", "first", "last", "head", "tail")

    def __init__(self, data: bytes, ids: np.ndarray, words: np.ndarray, tokens: np.ndarray):
        """`words` are the places where words start, in bytes, and `tokens` the same in tokens."""
        self.ids, self.first = ids, None
        if len(words) > 1:
            self.first, self.last = int(tokens[1]), int(tokens[-1])
            self.head, self.tail = data[:words[1]], data[words[-1]:]


class ChunkedBpe:
    """Encodes texts as the tokenizer does, but different chunks and words once only, while they are remembered.

    Words go from break to break, so they have the same tokens everywhere."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # The tokenizer is kept on the class, which a Python worker keeps from one task to the next.
        made = getattr(ChunkedBpe, "made", None)
        if made is None or made[0] != vocabulary:
            tokenizer = Tokenizer.from_str(vocabulary)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            made = ChunkedBpe.made = (vocabulary, tokenizer, token_bytes(tokenizer))
        _, self.tokenizer, self.bytes_of = made
        self.sizes = np.array([len(b) for b in self.bytes_of])
        self.known: dict[bytes, Chunk] = {}
        self.words: dict[bytes, bytes] = {}
        self.remembered = 0

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Tokens of new words. Words with breaks on both sides are encoded as one text, which is faster."""
        parted = [w for w in words if w[0] in b" \n" and 32 < w[-1] < 127]
        others = [w for w in words if not (w[0] in b" \n" and 32 < w[-1] < 127)]
        out = {}
        for i in range(0, len(parted), JOIN_WORDS):
            some = parted[i:i + JOIN_WORDS]
            ids = np.array(self.tokenizer.encode(b"".join(some).decode(), add_special_tokens=False).ids, np.int32)
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w) for w in some])) + 1
            data, ends = ids.tobytes(), (ends * 4).tolist()
            out.update(zip(some, (data[a:b] for a, b in zip([0, *ends], ends))))
        for i in range(0, len(others), BATCH_TEXTS):
            some = others[i:i + BATCH_TEXTS]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            out.update((w, array("i", e.ids).tobytes()) for w, e in zip(some, found))
        return out

    def tokens(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each text's tokens, and where its words start, in bytes and in tokens."""
        data = b"".join(texts)
        starts = np.cumsum([0, *map(len, texts)])
        byte = np.frombuffer(data, np.uint8)
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = (BEFORE[byte[:-1]] & BEHIND[byte[1:]]) > 0
        edge[starts] = True
        edges = np.flatnonzero(edge)
        words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        different = coded.dictionary.to_pylist()
        new = self._encode_words([w for w in different if w not in self.words])
        tokens = pa.array([self.words.get(w) or new[w] for w in different], pa.large_binary()).take(coded.indices)
        if len(self.words) < REMEMBERED_WORDS:  # the words seen first are the most frequent ones
            self.words.update(new)
        ids = np.frombuffer(tokens.buffers()[2] or b"", np.int32)
        places = np.concatenate(([0], np.cumsum(pc.binary_length(tokens).to_numpy() // 4)))
        at = np.searchsorted(edges, starts)
        return [(ids[places[a]:places[b]], edges[a:b] - start, places[a:b] - places[a])
                for a, b, start in zip(at[:-1].tolist(), at[1:].tolist(), starts.tolist())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        chunks = []
        for text in texts:
            data = text.encode()
            starts = chunk_starts(data)
            chunks.append([data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])])
        new = list(dict.fromkeys(c for parts in chunks for c in parts if c not in self.known))
        for data, found in zip(new, self.tokens(new)):
            self.known[data] = Chunk(data, found[0].copy(), *found[1:])
            self.remembered += len(data)
        joins: list[bytes] = []
        pieces = [self._pieces(parts, joins) for parts in chunks]
        repaired = [found[0] for found in self.tokens(joins)]
        if self.remembered > REMEMBERED_BYTES:
            self.known.clear()
            self.remembered = 0
        return [np.concatenate([repaired[p] if isinstance(p, int) else p for p in parts]) for parts in pieces]

    def _pieces(self, parts: list[bytes], joins: list[bytes]) -> list[np.ndarray | int]:
        """Token runs of a text's chunks, and between them numbers of the joins, which are encoded again."""
        if len(parts) == 1:
            return [self.known[parts[0]].ids]
        out: list[np.ndarray | int] = []
        waiting = b""
        for i, data in enumerate(parts):
            chunk = self.known[data]
            if chunk.first is None:
                waiting += data
                continue
            if i:
                out.append(len(joins))
                joins.append(waiting + chunk.head)
            last = i == len(parts) - 1
            out.append(chunk.ids[chunk.first if i else 0:None if last else chunk.last])
            waiting = b"" if last else chunk.tail
        if waiting:
            out.append(len(joins))
            joins.append(waiting)
        return out


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each token stands for. Visible Latin-1 characters stand for their own byte in a token's name,
    the characters from 256 on for the other bytes in their order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte_of[c] for c in name) for name in names]


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of whole texts, exactly as the vocabulary's tokenizer gives them without truncation, padding or added
    special tokens. A null text has null ids, an empty one none."""
    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ChunkedBpe(vocabulary)
        for texts in batches:
            for i in range(0, len(texts), BATCH_TEXTS):
                some = texts.iloc[i:i + BATCH_TEXTS]
                found = bpe.encode(some.fillna("").tolist())
                yield pd.Series([None if t is None else x for t, x in zip(some, found)], dtype=object)
                pa.default_memory_pool().release_unused()

    return run.asNondeterministic()(text)  # or results that are used twice would be computed twice


def decode(ids: Column, vocabulary: str) -> Column:
    """Texts of token ids, special tokens included; bytes that are no UTF-8 become replacement characters."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bytes_of = ChunkedBpe(vocabulary).bytes_of.__getitem__
        for lists in batches:
            for i in range(0, len(lists), BATCH_TEXTS):
                yield pd.Series([None if x is None else b"".join(map(bytes_of, x.tolist())).decode("utf-8", "replace")
                                 for x in lists.iloc[i:i + BATCH_TEXTS]], dtype=object)

    return run.asNondeterministic()(ids)


def encoded_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of tokens, with digests of the ids and of the text that they decode to."""
    vocabulary = read_vocabulary(name="byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    rows = rows.withColumn("decoded", decode(F.col("ids"), vocabulary))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
