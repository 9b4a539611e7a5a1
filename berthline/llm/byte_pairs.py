"""Byte-level BPE of whole text columns, by merging many distinct words at once.

Words of similar length stand as padded rows of one matrix. In each round every
row merges its leftmost pair of lowest rank; a row without such a pair is done.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from berthline.llm.rows import packed, unpacked

#: Words of a text: contractions, letters, digits, other signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words looked up together.
TOGETHER = 50_000
#: Distinct words whose ids a task remembers.
REMEMBERED = 200_000
#: Words over so many bytes are merged alone, since a round for each merge costs their length squared.
LONG = 256
#: Stands for "no such pair"; above every rank.
NONE = np.int64(2**31 - 1)


class Pairs:
    """Ranks of the tokens that two neighbours make, in an open-addressed hash table."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        left, right = np.array(list(pairs), dtype=np.int64).reshape(-1, 2).T
        keys, ranks = (left << 32) | right, np.fromiter(pairs.values(), np.int64, len(pairs))
        self.bits = max(8, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NONE)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]  # of several keys for one slot, one stays
            put = self.keys[slots] == keys
            self.ranks[slots[put]] = ranks[put]
            keys, ranks, slots = keys[~put], ranks[~put], (slots[~put] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's token, ``NONE`` where there is none; a negative id pairs with nothing."""
        shape, keys = left.shape, ((left << 32) | right).ravel()
        found = np.full(len(keys), NONE)
        open_ = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        slots = self._slots(keys[open_])
        while len(open_):
            there = self.keys[slots]
            hit = there == keys[open_]
            found[open_[hit]] = self.ranks[slots[hit]]
            on = ~hit & (there >= 0)
            open_, slots = open_[on], (slots[on] + 1) & (len(self.keys) - 1)
        return found.reshape(shape)


def merge_rows(ids: np.ndarray, pairs: Pairs, made: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge every row of ``ids``, which ends in -1 where it is shorter, until no pair is left.

    A pair becomes its rank, or the entry of ``made`` at its rank. Gives
    (numbers of rows, their ids with equal counts) for some rows at a time.
    """
    low, number = pairs.find(ids[:, :-1], ids[:, 1:]), np.arange(len(ids))
    while len(number):
        row = np.arange(len(number))
        at = low.argmin(axis=1) if low.shape[1] else None
        done = low[row, at] == NONE if low.shape[1] else np.ones(len(row), dtype=bool)
        if done.any():
            counts = (ids[done] >= 0).sum(axis=1)
            for count in np.unique(counts):
                yield number[done][counts == count], ids[done][counts == count, :count]
            ids, low, number = ids[~done], low[~done], number[~done]
            if not len(number):
                return
            at, row = at[~done], np.arange(len(number))
        ids[row, at] = low[row, at] if made is None else made[low[row, at]]
        keep = np.ones(ids.shape, dtype=bool)
        keep[row, at + 1] = False
        ids = ids[keep].reshape(len(row), -1)
        keep = np.ones(low.shape, dtype=bool)
        keep[row, at] = False
        low = low[keep].reshape(len(row), -1)
        some = at > 0
        low[row[some], at[some] - 1] = pairs.find(ids[row[some], at[some] - 1], ids[row[some], at[some]])
        some = at < low.shape[1]
        low[row[some], at[some]] = pairs.find(ids[row[some], at[some]], ids[row[some], at[some] + 1])


class Vocabulary:
    """Tokens by rank, from lines of a token in base 64 and its rank."""

    def __init__(self, table: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, table.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        halves = ((token, at) for token in self.ranks for at in range(1, len(token)))
        both = ((self.ranks.get(token[:at]), self.ranks.get(token[at:]), token) for token, at in halves)
        self.joined = {(a, b): self.ranks[token] for a, b, token in both if a is not None and b is not None}
        self.pairs = Pairs(self.joined)

    def merge_rows(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of ``words``, as (numbers of words, their ids with equal counts) for some words at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        inside = np.arange(int(sizes.max())) < sizes[:, None]
        ids = np.full(inside.shape, -1, dtype=np.int64)
        ids[inside] = self.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        return merge_rows(ids, self.pairs)

    def merge_long(self, word: bytes) -> list[int]:
        """The ids of one long word: the same merges, taken from a heap of pairs."""
        ids = self.bytes[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranked = ((self.joined.get(pair), at) for at, pair in enumerate(zip(ids, ids[1:])))
        heap = [(rank, at) for rank, at in ranked if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            right = after[at]
            if ids[at] < 0 or right == len(ids) or self.joined.get((ids[at], ids[right])) != rank:
                continue  # one of the two has been merged since
            ids[at], ids[right], after[at] = rank, -1, after[right]
            if after[at] < len(ids):
                before[after[at]] = at
            for first in (before[at], at):
                if first >= 0 and after[first] < len(ids):
                    made = self.joined.get((ids[first], ids[after[first]]))
                    if made is not None:
                        heapq.heappush(heap, (made, first))
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=2)
def vocabulary(table: str) -> Vocabulary:
    """The vocabulary of a rank table, made once for all tasks of a worker."""
    return Vocabulary(table)


class Encoder:
    """Token ids of texts; each distinct word is merged once while it is remembered."""

    def __init__(self, table: str):
        import regex

        self.vocabulary = vocabulary(table)
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        rows: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode()
            if data in self.vocabulary.ranks:
                self.known[word] = self.vocabulary.ranks[data].to_bytes(4, "little")
            elif len(data) > LONG:
                self.known[word] = np.array(self.vocabulary.merge_long(data), dtype="<u4").tobytes()
            else:
                rows.setdefault((len(data) - 1).bit_length(), []).append((word, data))
        for same in rows.values():
            for at in range(0, len(same), 10_000):
                some = same[at : at + 10_000]
                for numbers, ids in self.vocabulary.merge_rows([data for _, data in some]):
                    flat, size = ids.astype("<u4").tobytes(), 4 * ids.shape[1]
                    for i, number in enumerate(numbers.tolist()):
                        self.known[some[number][0]] = flat[i * size : (i + 1) * size]

    def lists(self, text: str) -> Iterator[list[str]]:
        """The words of a text, in several lists if it is long."""
        if len(text) <= TOGETHER:
            yield self.pattern.findall(text)
            return
        found = self.pattern.finditer(text)
        while words := [match.group() for match in islice(found, TOGETHER)]:
            yield words

    def parts(self, texts: Iterable[str]) -> Iterator[list[tuple[int, list[str]]]]:
        """Words of the texts, some ``TOGETHER`` at a time, as lists with their text's number."""
        group, size = [], 0
        for number, text in enumerate(texts):
            for words in self.lists(text):
                group.append((number, words))
                size += len(words)
                if size >= TOGETHER:
                    yield group
                    group, size = [], 0
        yield group

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        out = [[] for _ in texts]
        for group in self.parts(texts):
            new = set().union(*(words for _, words in group))
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.learn(new.difference(self.known))
            for number, words in group:
                out[number].append(b"".join(map(self.known.__getitem__, words)))
        return [b"".join(parts) for parts in out]


def _slices(column: pa.Array, most: int = 2_000_000) -> Iterator[pa.Array]:
    """Slices of a text or binary column of at most ``most`` bytes; one longer value is taken alone."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
        yield column.slice(at, end - at)
        at = end


def encode_texts(docs: DataFrame, table: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids`` in place of ``text``.

    ``table`` is the content of a rank file: a token in base 64 and its rank on
    each line. Ids are those of the tiktoken library without special tokens, as
    little-endian unsigned 32-bit numbers in one binary value. A null or empty
    text has no ids. Rows stay as they are otherwise: repeated ones, those
    without an id and columns of any name, of which only ``n_tokens`` and
    ``token_ids`` are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(table)
        for batch in batches:
            at = 0
            for texts in _slices(batch.column("text")):
                ids = encoder.encode([text or "" for text in texts.to_pylist()])
                counts = pa.array([len(i) // 4 for i in ids], pa.int64())
                rest = batch.column("rest").slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([rest, counts, pa.array(ids, pa.binary())], ["rest", "n_tokens", "token_ids"])
                at += len(texts)

    rows = packed(docs).select("text", "rest")
    schema = StructType([rows.schema["rest"], StructField("n_tokens", LongType()), StructField("token_ids", BinaryType())])
    return unpacked(rows.mapInArrow(run, schema), [c for c in docs.columns if c != "text"], "n_tokens", "token_ids")


def decode_ids(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with the UTF-8 bytes of their ``token_ids`` as ``text_bytes``; without ids, they are empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(table).tokens
        for batch in batches:
            at = 0
            for column in _slices(batch.column("token_ids")):
                found = []
                for value in column:
                    ids = np.frombuffer(value.as_py() or b"", dtype="<u4")
                    some = (ids[i : i + TOGETHER].tolist() for i in range(0, len(ids), TOGETHER))
                    found.append(b"".join(b"".join(map(tokens.__getitem__, part)) for part in some))
                rest = batch.column("rest").slice(at, len(column))
                yield pa.RecordBatch.from_arrays([rest, pa.array(found, pa.binary())], ["rest", "text_bytes"])
                at += len(column)

    both = rows.select("token_ids", F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("rest"))
    schema = StructType([both.schema["rest"], StructField("text_bytes", BinaryType())])
    return unpacked(both.mapInArrow(run, schema), rows.columns, "text_bytes")
