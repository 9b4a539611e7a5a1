"""Removal of byte strings that occur more than once, by earlier matches in suffix order.

Runs of 200-byte windows move as one row each, filed under an anchor (see
``anchors``). A run whose bytes all occur again is repeated as a whole. Runs
that share an anchor but differ somewhere are brought together, and their
suffixes sorted by the bytes that matter. There each string lies next to the
match before it, which tells the first copy from later ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from berthline.llm.anchors import segments
from berthline.llm.passages import list_spans
from berthline.llm.rolling import CODES, chunks
from berthline.llm.rows import NO_ID, one_text_each, packed, saved, unpacked

LENGTH = 200
GRAM = 40
#: Runs that one task compares at once.
BLOCK = 10_000


def _runs(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for texts in chunks(batch.column("text")):
                runs = segments(CODES[texts.data], texts.offsets, length, gram)
                document = np.searchsorted(texts.offsets, runs.starts, side="right") - 1
                columns = [runs.anchors.view(np.int64), runs.contexts.view(np.int64), ids[texts.first + document]]
                columns += [(runs.starts - texts.offsets[document]).astype(np.int32), (runs.lasts - runs.starts + 1).astype(np.int32)]
                columns.append(runs.doubled)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "context", "id", "start", "windows", "doubled"])

    return run


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of every suffix by its first ``length`` bytes, equal ones sharing theirs, by prefix doubling."""
    ranks, span = data.astype(np.int64), 1
    while span < length:
        step = min(span, length - span)
        after = np.zeros(len(ranks), dtype=np.int64)
        after[: len(ranks) - step] = ranks[step:] + 1
        _, ranks = np.unique(ranks * (int(ranks.max()) + 2) + after, return_inverse=True)
        span += step
    return ranks


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int, keep_first: bool = False) -> np.ndarray:
    """Which of the ``starts`` in ``data`` begin a ``length``-byte string that begins at another of them, or at an earlier one.

    In suffix order the strings of one rank lie together by position. So a
    suffix has an earlier match of full length exactly if its neighbour
    before it has its rank, and a later one if the neighbour after it has.
    """
    ranks = suffix_ranks(data, length)[starts]
    order = np.lexsort((starts, ranks))
    same = ranks[order][1:] == ranks[order][:-1]
    found = np.zeros(len(starts), dtype=bool)
    found[order[1:]] = same
    if not keep_first:
        found[order[:-1]] |= same
    return found


def _contexts(length: int):
    """Cut the bytes of the listed runs out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, flat = batch.column("id").to_numpy(), batch.column("runs").flatten()
            rows = pc.list_parent_indices(batch.column("runs")).to_numpy()
            starts, windows = (flat.field(c).to_numpy().astype(np.int64) for c in ("start", "windows"))
            for texts in chunks(batch.column("text")):
                own = np.flatnonzero((rows >= texts.first) & (rows < texts.first + len(texts)))
                begin = texts.offsets[rows[own] - texts.first] + starts[own]
                data = texts.data.tobytes()
                cut = [data[a:b] for a, b in zip(begin.tolist(), (begin + windows[own] + length - 1).tolist())]
                taken = flat.take(pa.array(own))
                yield pa.RecordBatch.from_arrays(
                    [taken.field("anchor"), taken.field("alone"), pa.array(ids[rows[own]]), taken.field("start"), pa.array(cut, pa.binary())],
                    ["anchor", "alone", "id", "start", "bytes"],
                )

    return run


def _compared(length: int, keep_first: bool):
    def run(group: pa.Table) -> pa.Table:
        if keep_first:
            # In the order of the documents; rows that repeat an id are one document.
            group = group.group_by(["id", "start"]).aggregate([("bytes", "min"), ("alone", "min")]).rename_columns(["id", "start", "bytes", "alone"])
            group = group.sort_by([("id", "ascending"), ("start", "ascending")])
        pieces = [b.as_py() for b in group.column("bytes")]
        sizes = np.array([len(p) for p in pieces])
        begin = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        piece = np.repeat(np.arange(len(pieces)), counts)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = repeated_starts(np.frombuffer(b"".join(pieces), dtype=np.uint8), begin[piece] + at, length, keep_first)
        found &= group.column("alone").to_numpy()[piece]
        first = found.copy()
        first[1:] &= ~(found[:-1] & (piece[1:] == piece[:-1]))
        last = found.copy()
        last[:-1] &= ~(found[1:] & (piece[1:] == piece[:-1]))
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        ids, starts = (group.column(c).to_numpy()[piece[first]] for c in ("id", "start"))
        return pa.table({"id": ids, "start": (starts + at[first]).astype(np.int32), "windows": (last - first + 1).astype(np.int32)})

    return run


def _removed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, counts = list_spans(batch.column("spans"))
            sizes, removals, runs, kept = [], [], [], []
            for texts in chunks(batch.column("text")):
                own = (rows >= texts.first) & (rows < texts.first + len(texts))
                begin = texts.offsets[rows[own] - texts.first] + starts[own]
                change = np.zeros(len(texts.data) + 1, dtype=np.int32)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + counts[own] + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
                opens[edges] = gone[edges]
                sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[texts.offsets]) for x in (gone, opens)]
                sizes.extend(np.diff(texts.offsets))
                removals.extend(sums[0])
                runs.extend(sums[1])
                rest, ends = texts.data[~gone].tobytes(), np.concatenate([[0], np.cumsum(~gone)])[texts.offsets].tolist()
                kept.extend(rest[a:b] for a, b in zip(ends[:-1], ends[1:]))
            new = [pa.array(x, pa.int64()) for x in (sizes, removals, runs)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "text", "rest")), *new, pa.array(kept, pa.binary())], ["id", "text", "rest", *ADDED])

    return run


ADDED = ["n_bytes", "n_removed", "n_spans", "kept_bytes"]


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep_first: bool = False) -> DataFrame:
    """``docs`` with the bytes that no repeated ``length``-byte string covers.

    A string is repeated if it starts anywhere else, in the same document too.
    With ``keep_first`` it must start earlier, in a smaller ``doc_id`` or
    further ahead in the same document, so that the first copy stays; rows
    that repeat an id are then one document.
    Adds ``n_bytes`` of the UTF-8 text, ``n_removed``, ``n_spans`` removed in
    one piece each, and ``kept_bytes``, which may end inside a character; they replace
    columns of these names. A null text is empty. Rows without an id stay
    whole, and so do those whose id stands for different texts. Without ``keep_first``, repeated rows count as other documents, so their strings go.
    """
    known_rows = one_text_each(packed(docs))
    rows = known_rows.repartition("id")
    source = known_rows.select("id", "text").where((F.col("id") != NO_ID) & F.col("text").isNotNull())
    runs = saved(source.mapInArrow(_runs(length, gram), "anchor long, context long, id long, start int, windows int, doubled boolean"), "byte-runs")
    contexts = runs.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("id", "start", "windows", "doubled")).alias("one"))
    differ = (F.count("*") > 1) | F.max("one.doubled")
    shared = contexts.groupBy("anchor").agg(F.sum("n").alias("met"), differ.alias("differ")).where("met > 1 OR differ")
    known = saved(contexts.join(shared.drop("met"), "anchor"), "byte-contexts")
    whole = runs.join(known.where("n > 1").select("anchor", "context", "one"), ["anchor", "context"])
    if keep_first:
        whole = whole.where((F.col("id") != F.col("one.id")) | (F.col("start") != F.col("one.start")))
    whole = whole.select("id", "start", "windows")

    # Runs that go as a whole need no search, unless their first copy may stay.
    run = F.struct("anchor", (F.lit(keep_first) | (F.col("n") == 1)).alias("alone"), "one.start", "one.windows")
    edges = known.where("differ").groupBy("one.id").agg(F.collect_list(run).alias("runs"))
    pieces = rows.join(edges, "id").mapInArrow(_contexts(length), "anchor long, alone boolean, id long, start int, bytes binary")
    blocks = known.where("differ").groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    groups = max(1, known.where("differ").count() // (BLOCK // 2))
    placed = pieces.join(blocks, "anchor", "left").withColumn("block", F.pmod(F.xxhash64("id", "start"), F.coalesce("blocks", F.lit(1))))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
    cells = placed.withColumn("other", other).select(
        F.when(F.col("blocks").isNull(), F.pmod("anchor", F.lit(groups))).otherwise(F.col("anchor")).alias("part"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "start", "alone", "bytes",
    )
    partly = cells.groupBy("part", "low", "high").applyInArrow(_compared(length, keep_first), "id long, start int, windows int")

    spans = whole.unionByName(partly).groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    added = [StructField(c, BinaryType() if c == "kept_bytes" else LongType()) for c in ADDED]
    schema = StructType([*rows.schema.fields, *added])
    return unpacked(rows.join(spans, "id", "left").mapInArrow(_removed(length), schema), docs.columns, *ADDED)
