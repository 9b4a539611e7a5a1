"""Removal of passages that an earlier document already holds.

Every window of ``window`` consecutive words is identified by a Rabin-Karp
hash. A window is repeated if its words also start in a document with a
smaller id; the words of overlapping repeated windows merge into maximal
removal intervals. All windows are judged on the input text.

The hashes are counted in two steps, so that a row moves per run of windows
and not per window. Runs filed under one anchor (see ``anchors``) are grouped
by the hash of all their words: in later copies of an equal run every window
is repeated. Only runs that share an anchor but differ somewhere, at the
edges of shared passages, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from berthline.llm.anchors import segments
from berthline.llm.rolling import Rolling, chunks, word_hashes, words
from berthline.llm.rows import NO_ID, one_text_each, packed, saved, unpacked

#: Words in a repeated passage, and in the grams that anchors are chosen from.
WINDOW = 50
GRAM = 16


def _runs(window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for texts in chunks(batch.column("text")):
                found = words(texts)
                runs = segments(word_hashes(texts, found), found.bounds, window, gram)
                document = np.searchsorted(found.bounds, runs.starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(runs.anchors.view(np.int64)),
                        pa.array(runs.contexts.view(np.int64)),
                        pa.array(ids[texts.first + document]),
                        pa.array((runs.starts - found.bounds[document]).astype(np.int32)),
                        pa.array((runs.lasts - runs.starts + 1).astype(np.int32)),
                    ],
                    ["anchor", "context", "id", "start", "windows"],
                )

    return run


def _spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``firsts[i], firsts[i] + 1, ...``, ``counts[i]`` numbers for each ``i``."""
    return np.repeat(firsts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def list_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows, starts and counts of a column of lists of (start, windows) structs."""
    rows = pc.list_parent_indices(column).to_numpy()
    flat = column.flatten()
    return rows, flat.field("start").to_numpy().astype(np.int64), flat.field("windows").to_numpy().astype(np.int64)


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            rows, starts, counts = list_spans(batch.column("spans"))
            for texts in chunks(batch.column("text")):
                found = words(texts)
                hashes = Rolling(word_hashes(texts, found)).windows(window)
                own = (rows >= texts.first) & (rows < texts.first + len(texts))
                document = np.repeat(rows[own] - texts.first, counts[own])
                at = _spread(starts[own], counts[own])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[found.bounds[document] + at].view(np.int64)),
                        pa.array(ids[texts.first + document]),
                        pa.array(at.astype(np.int32)),
                    ],
                    ["hash", "id", "start"],
                )

    return run


def _removed(window: int):
    """Cut the words of the listed windows out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, counts = list_spans(batch.column("spans"))
            kept, totals, removals = [pa.array([], pa.string())], [], []
            for texts in chunks(batch.column("text")):
                found = words(texts)
                own = (rows >= texts.first) & (rows < texts.first + len(texts))
                at = found.bounds[rows[own] - texts.first] + starts[own]
                change = np.zeros(len(found.starts) + 1, dtype=np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + counts[own] + window - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                totals.extend(np.diff(found.bounds))
                removals.extend(np.diff(np.concatenate([[0], np.cumsum(gone)])[found.bounds]))
                kept.append(_without(texts, found, gone))
            text = pc.if_else(pc.is_null(batch.column("text")), pa.scalar(None, pa.string()), pa.concat_arrays(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), text, batch.column("rest"), pa.array(totals, pa.int64()), pa.array(removals, pa.int64())],
                ["id", "text", "rest", "passage_words", "passage_removed"],
            )

    return run


def _without(texts, found, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked ``gone``, each cut with the white space after it."""
    cut = np.zeros(len(texts.data) + 1, dtype=np.int8)
    ends = texts.offsets[1:][found.documents()]
    following = np.append(found.starts[1:], len(texts.data))
    np.add.at(cut, found.starts[gone], 1)
    np.add.at(cut, np.minimum(following, ends)[gone], -1)
    keep = np.cumsum(cut[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[texts.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(texts.data[keep])]).cast(pa.string())


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """The documents without words covered by a ``window``-word passage of a document with a smaller id.

    All columns stay, ``text`` with what is left of it. Two more columns count
    each text's words (``passage_words``) and those removed
    (``passage_removed``); they replace columns of these names. A null text
    stays null and has no words. A document without an id, or with fewer words
    than a window, stays whole. Rows that repeat an id never remove each other;
    if their texts differ, they stay whole.
    """
    known_rows = one_text_each(packed(docs))
    rows = known_rows.repartition("id")
    source = known_rows.select("id", "text").where((F.col("id") != NO_ID) & F.col("text").isNotNull())
    runs = saved(source.mapInArrow(_runs(window, gram), "anchor long, context long, id long, start int, windows int"), "runs")

    contexts = runs.groupBy("anchor", "context").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = (
        contexts.groupBy("anchor")
        .agg(F.min("first").alias("lowest"), F.max("last").alias("highest"), F.count("*").alias("contexts"))
        .where("lowest < highest")
        .select("anchor", "contexts")
    )
    known = saved(
        runs.join(contexts.drop("last").join(shared, "anchor"), ["anchor", "context"])
        .where("id > first OR contexts > 1")
        .drop("anchor", "context"),
        "shared-runs",
    )
    span = F.struct("start", "windows")
    later = known.where("id > first").select("id", span.alias("span"))

    edges = known.where("id = first").groupBy("id").agg(F.collect_list(span).alias("spans"))
    windows = rows.join(edges, "id").mapInArrow(_windows(window), "hash long, id long, start int")
    repeated = windows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    single = windows.join(repeated, "hash").where("id > first")

    spans = (
        later.unionByName(single.select("id", F.struct("start", F.lit(1).alias("windows")).alias("span")))
        .groupBy("id")
        .agg(F.collect_list("span").alias("spans"))
    )
    schema = StructType(rows.schema.fields + [StructField(c, LongType()) for c in ("passage_words", "passage_removed")])
    kept = rows.join(spans, "id", "left").mapInArrow(_removed(window), schema)
    return unpacked(kept, docs.columns, "passage_words", "passage_removed")
