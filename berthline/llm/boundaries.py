"""Compressed sets of positions that give the k-th member, and fill-in-the-middle documents cut at token ends.

A set keeps the positions of each 65,536 wide block in the smallest of three
containers: an array of members, a bitmap, or runs. The members before each
container are counted once, so that a rank leads to its container by binary
search and to its member inside by a local lookup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from berthline.llm.rolling import SPACE, Texts, chunks
from berthline.llm.rows import unpacked

BLOCK = 1 << 16

#: Marks before the three parts of a document.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Array:
    """Sorted members, two bytes each."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)
        self.bytes = self.members.nbytes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks].astype(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, positions)


class Bitmap:
    """One bit for each position, with the bits before each byte counted when asked."""

    def __init__(self, members: np.ndarray):
        bits = np.zeros(BLOCK, dtype=bool)
        bits[members] = True
        self.bits = np.packbits(bits)
        self.bytes = self.bits.nbytes

    def _before(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        before = self._before()
        byte = np.searchsorted(before, ranks, side="right") - 1
        inside = np.cumsum(np.unpackbits(self.bits[byte, None], axis=1), axis=1)
        return 8 * byte + (inside <= (ranks - before[byte])[:, None]).sum(axis=1)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        byte, bit = positions >> 3, positions & 7
        part = np.append(self.bits, np.uint8(0))[byte] >> (8 - bit)
        return self._before()[byte] + np.bitwise_count(part)


class Runs:
    """First positions and lengths of unbroken runs."""

    def __init__(self, members: np.ndarray):
        first = np.flatnonzero(np.diff(members, prepend=-2) > 1)
        self.starts = members[first].astype(np.uint16)
        self.before = np.append(first, len(members)).astype(np.int32)
        self.bytes = self.starts.nbytes + self.before.nbytes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, side="right") - 1
        return self.starts[run] + (ranks - self.before[run])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, positions, side="right") - 1
        inside = np.minimum(positions - self.starts[run], self.before[run + 1] - self.before[run])
        return np.where(run < 0, 0, self.before[run] + inside)


class PositionSet:
    """A set made from the sorted members of one block after another, each given from the block's begin."""

    def __init__(self, blocks: Iterable[np.ndarray]):
        self.containers = []
        counts = []
        for members in blocks:
            self.containers.append(min((kind(members) for kind in (Array, Bitmap, Runs)), key=lambda c: c.bytes))
            counts.append(len(members))
        self.before = np.array(list(accumulate(counts, initial=0)), dtype=np.int64)

    def _each(self, block: np.ndarray, values: np.ndarray, act: str) -> np.ndarray:
        out = np.zeros(len(values), dtype=np.int64)
        for number in np.unique(block).tolist():
            own = block == number
            out[own] = getattr(self.containers[number], act)(values[own])
        return out

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members of the given ranks, counted from 0."""
        block = np.searchsorted(self.before, ranks, side="right") - 1
        return block * BLOCK + self._each(block, ranks - self.before[block], "select")

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """How many members lie before each position."""
        block = np.minimum(positions // BLOCK, len(self.containers) - 1)
        return self.before[block] + self._each(block, positions - block * BLOCK, "rank")


def token_ends(texts: Texts) -> PositionSet:
    """The last byte of every token: a word with the white space before it, or white space that ends a text."""

    def blocks() -> Iterator[np.ndarray]:
        edges = texts.offsets[1:][np.diff(texts.offsets) > 0] - 1
        for at in range(0, max(1, len(texts.data)), BLOCK):
            gap = SPACE[texts.data[at : at + BLOCK + 1]]
            last = ~gap[:BLOCK]
            last[: len(gap) - 1] &= gap[1:]
            last[edges[np.searchsorted(edges, at) : np.searchsorted(edges, at + BLOCK)] - at] = True
            yield np.flatnonzero(last)

    return PositionSet(blocks())


#: Bytes that begin a character.
LEADING = bytes(c for c in range(256) if c & 0xC0 != 0x80)


def _characters(data: bytes) -> int:
    return len(data) - len(data.translate(None, LEADING))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms = batch.column("form").to_pylist()
        draws = np.stack([batch.column(c).to_numpy() for c in ("first", "second")])
        for texts in chunks(batch.column("text")):
            ends, own = token_ends(texts), slice(texts.first, texts.first + len(texts))
            before = ends.rank(texts.offsets)
            counts = np.diff(before)
            ranks = np.sort(draws[:, own] % (counts + 1), axis=0)
            cuts = np.broadcast_to(texts.offsets[:-1], ranks.shape).copy()
            cuts[ranks > 0] = ends.select((before[:-1] + ranks - 1)[ranks > 0]) + 1
            data, out, sizes = texts.data.tobytes(), [], []
            for form, start, a, b, end in zip(forms[own], texts.offsets.tolist(), *cuts.tolist(), texts.offsets[1:].tolist()):
                prefix, middle, suffix = data[start:a], data[a:b], data[b:end]
                if form == "plain":
                    out.append(data[start:end])
                elif form == "psm":
                    out.append(b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle]))
                else:
                    out.append(b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle]))
                sizes.append((None, None) if form == "plain" else (_characters(prefix), _characters(middle)))
            columns = [pa.array(out, pa.string()), batch.column("rest").slice(texts.first, len(texts)), batch.column("form").slice(texts.first, len(texts))]
            columns += [pa.array(counts, pa.int64()), *(pa.array(c, pa.int64()) for c in zip(*sizes))]
            yield pa.RecordBatch.from_arrays(columns, ["text", "rest", "form", "n_tokens", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``docs`` with ``percent`` of the texts cut in three at token ends and their middle moved last.

    A token is a word with the white space before it; white space that ends a
    text is one too. Both cuts and the form follow from ``seed`` and the
    document's id alone, so that repeated rows are cut alike. ``form`` is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle;
    ``suffix_first`` percent of the texts cut) or ``plain``. A null text becomes
    an empty one; it and texts that hold a mark stay plain. A missing id counts
    as an empty one. ``prefix_chars`` and ``middle_chars`` are null for plain
    texts, ``n_tokens`` is never null; these and ``form`` replace columns of
    their names.
    """
    text, digest = F.coalesce("text", F.lit("")), F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    first, second, moved, order = (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (moved % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    drawn = docs.select(text.alias("text"), rest.alias("rest"), form.alias("form"), first.alias("first"), second.alias("second"))
    made = [StructField("n_tokens", LongType()), StructField("prefix_chars", LongType()), StructField("middle_chars", LongType())]
    cut = drawn.mapInArrow(_cut, StructType([*drawn.schema.fields[:3], *made]))
    return unpacked(cut, docs.columns, "form", *(field.name for field in made))


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)
