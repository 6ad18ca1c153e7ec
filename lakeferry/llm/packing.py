"""Packing of tokenised documents into training sequences of bounded length, in order.

Where sequences are cut is chosen by dynamic programming: the sum of padding and of penalties for cuts inside
documents is least. A monotone queue finds each best predecessor, so a pass takes time linear in the cut points.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

PIECE = ("start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
#: Tokens that are packed in one pass, about; the open last sequence goes on into the next pass.
PASS_TOKENS = 1 << 19
#: Words whose tokens a task remembers at most.
CACHE_WORDS = 200_000


@dataclass(frozen=True)
class Packing:
    """How to pack. Cut penalties are in tokens of padding that a cut may save at least."""
    vocabulary: str  # the tokenizer's JSON
    length: int = 4096
    end_token: int = 2
    sentence_cut: int = 8
    word_cut: int = 64
    longest_run: int = 256  # tokens without a sentence's end after which a cut is allowed anyway


# Marks after a letter and before white space are a token run of their own, so they may be parted from their word.
# Apostrophes can belong to the word's tokens, and bars to a special token.
MARKS = re.compile(r"[!-&(-/:-@\[-`{}~](?<=[^\W\d_].)[!-&(-/:-@\[-`{}~]*(?=\s)")
# With these characters, lower-casing a text before the tokenizer does may give other tokens.
CASE_MATTERS = re.compile("[\u0130\u0300-\u036f\u03a3]")
# Words are parted here, where the tokenizer sees ordinary characters.
NOT_BLANK = re.compile("[\x1c-\x1f]")
#: Words that are encoded at once, and how many of them make one text.
ENCODE_WORDS = 5000
JOIN_WORDS = 500


class WordTokens:
    """Token ids of texts, by way of a bounded cache of words: white space always parts tokens here."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # The vocabulary is kept on the class, which a Python worker keeps from one task to the next.
        made = getattr(WordTokens, "made", None)
        if made is None or made[0] != vocabulary:
            tokenizer = Tokenizer.from_str(vocabulary)
            names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())] + [""]
            ends_run = np.array([name.endswith("</w>") for name in names])
            ends_sentence = np.array([bool(re.fullmatch(r"[.!?]+</w>", name)) for name in names])
            made = WordTokens.made = (vocabulary, tokenizer, ends_run, ends_sentence)
        _, self.tokenizer, self.ends_run, self.ends_sentence = made
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for i in range(0, len(texts), ENCODE_WORDS)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + ENCODE_WORDS], add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Tokens of each word. Words that are one run of tokens each are encoded as one text, which is faster."""
        out = []
        for i in range(0, len(words), JOIN_WORDS):
            some = words[i:i + JOIN_WORDS]
            ids = np.frombuffer(self._encode([" ".join(some)])[0], "<u4")
            ends = np.flatnonzero(self.ends_run[ids]) + 1
            if len(ends) == len(some) and ends[-1] == len(ids):
                data, ends = ids.tobytes(), (ends * 4).tolist()
                out += [data[a:b] for a, b in zip([0] + ends, ends)]
            else:  # some word has several runs
                out += self._encode(some)
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        lists = pc.utf8_split_whitespace(pa.array(
            [MARKS.sub(r" \g<0>", t if CASE_MATTERS.search(t) else t.lower()) for t in texts], pa.large_string()))
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = sorted((w for w in words if w not in self.known), key=str.isalpha)
        mixed = len(new) - sum(map(str.isalpha, new))  # letters alone are one run
        self.known.update(zip(new, self._encode(new[:mixed]) + self._encode_words(new[mixed:])))
        tokens = pa.array([self.known[w] for w in words], pa.large_binary()).take(coded.indices)
        if len(self.known) > CACHE_WORDS:  # words seen first are the most frequent ones
            for w in new:
                del self.known[w]
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(tokens).to_numpy() // 4)))[lists.offsets.to_numpy()]
        ids = np.frombuffer(tokens.buffers()[2] or b"", "<u4")
        out = [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        whole = [i for i, t in enumerate(texts) if NOT_BLANK.search(t)]
        for i, own in zip(whole, self._encode([texts[i] for i in whole])):
            out[i] = np.frombuffer(own, "<u4")
        return out


def choose_cuts(points: np.ndarray, penalties: np.ndarray, length: int) -> np.ndarray:
    """The cut points with the least padding plus penalties, each at most `length` after the one before.

    `points` rise from 0 in steps of at most `length`; the first and last are always cut."""
    at, cost = points.tolist(), penalties.tolist()
    best, came = [0.0] * len(at), [0] * len(at)
    queue: deque[int] = deque()  # predecessors in reach, cheapest first; value: cost so far + place
    value = [0.0] * len(at)
    for j in range(1, len(at)):
        i = j - 1
        value[i] = best[i] + at[i]
        while queue and value[queue[-1]] >= value[i]:
            queue.pop()
        queue.append(i)
        while at[queue[0]] < at[j] - length:
            queue.popleft()
        i = came[j] = queue[0]
        best[j] = value[i] + length - at[j] + cost[j]
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return points[cuts[::-1]]


def _cut_points(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, how: Packing) -> tuple[np.ndarray, np.ndarray]:
    """Where cuts are allowed, and what each costs: nothing at a document's end."""
    soft = np.zeros(len(ids) + 1, bool)
    soft[1:] = ends_sentence[ids]
    soft[doc_ends] = True
    allowed = soft.copy()
    allowed[[0, -1]] = True
    edges = np.flatnonzero(allowed)
    run = min(how.longest_run, how.length)
    for i in np.flatnonzero(np.diff(edges) > run):
        allowed[edges[i] + run:edges[i + 1]:run] = True
    points = np.flatnonzero(allowed)
    penalties = np.where(soft[points], how.sentence_cut, how.word_cut)
    penalties[np.searchsorted(points, doc_ends)] = 0
    return points, penalties


def _tail_cuts(left: int, how: Packing) -> list[int]:
    """Lengths for the tokens left at the end: powers of two, which aren't padded, if those cuts cost less."""
    powers = [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]
    return powers if (len(powers) - 1) * how.word_cut < how.length - left else [left]


def _pack(how: Packing, key_names: list[str]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = WordTokens(how.vocabulary)
        sequence = TaskContext.get().partitionId() << 33
        keys: list[pd.DataFrame] = []  # of the documents that aren't packed to their end, and their tokens
        parts: list[np.ndarray] = []
        skip = 0  # tokens of the first of them that are packed

        def packed(last: bool) -> pd.DataFrame | None:
            nonlocal sequence, skip, keys, parts
            if not parts:
                return None
            sizes = np.array([len(p) for p in parts])
            ends = np.cumsum(sizes) - skip
            starts = ends - sizes  # the first may lie before 0
            ids = np.concatenate(parts)[skip:]
            cuts = choose_cuts(*_cut_points(ids, ends, tokens.ends_sentence, how), how.length)
            if last:
                cuts = np.concatenate((cuts[:-1], cuts[-2] + np.cumsum(_tail_cuts(int(cuts[-1] - cuts[-2]), how))))
            else:
                cuts = cuts[:-1]
            done = int(cuts[-1])
            firsts = np.union1d(cuts, ends[ends < done])[:-1] if done else np.zeros(0, np.int64)
            untils = np.append(firsts[1:], done)[:len(firsts)]
            doc = np.searchsorted(ends, firsts, "right")
            seq = np.searchsorted(cuts, firsts, "right") - 1
            all_keys = pd.concat(keys, ignore_index=True)
            out = all_keys.iloc[doc].reset_index(drop=True)
            out["start"], out["length"] = firsts - starts[doc], untils - firsts
            out["ids"] = [ids[a:b].tobytes() for a, b in zip(firsts.tolist(), untils.tolist())]
            out["doc_tokens"], out["sequence_id"], out["offset"] = sizes[doc], sequence + seq, firsts - cuts[seq]
            sequence += len(cuts) - 1
            open_doc = int(np.searchsorted(ends, done, "right"))
            skip = done - int(starts[open_doc]) if open_doc < len(parts) else 0
            keys, parts = [all_keys.iloc[open_doc:]], parts[open_doc:]
            return out

        waiting = 0
        for frame in frames:
            for i in range(0, len(frame), 500):
                some = frame.iloc[i:i + 500]
                encoded = tokens.encode(some["_text"].fillna("").tolist())
                keys.append(some[key_names])
                parts += [np.append(ids, np.uint32(how.end_token)) for ids in encoded]
                waiting += sum(map(len, encoded)) + len(encoded)
                if waiting >= PASS_TOKENS:
                    yield packed(False)
                    waiting = 0
                    pa.default_memory_pool().release_unused()
        out = packed(True)
        if out is not None:
            yield out
        tokens.known.clear()  # the worker may serve other stages next
        pa.default_memory_pool().release_unused()

    return run


def pack(docs: DataFrame, how: Packing, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Pieces of documents, placed in sequences of at most `how.length` tokens.

    Each input partition is packed by itself, in its order and without a shuffle. A row is one piece: the
    columns `keep` of its document, `start` (the document's tokens before it), `length`, `ids` (little-endian
    32-bit), `doc_tokens`, `sequence_id` and `offset` in the sequence. Every token lies in exactly one piece; a
    null or empty text has just the end token. Kept columns may be null or repeat."""
    rows = docs.select(*keep, F.col(f"`{text_col}`").alias("_text"))
    schema = StructType(docs.select(*keep).schema.fields + StructType.fromDDL(PIECE).fields)
    return rows.mapInPandas(_pack(how, list(keep)), schema)


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's JSON from a folder on the machine that starts the job; TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of all `documents` in sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{tables}/documents.parquet"), Packing(read_vocabulary()))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
