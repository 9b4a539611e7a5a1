"""Documents drawn by how much their words resemble those of target texts.

Words fall into 10,000 buckets. A document's weight is the sum of its buckets'
gains, computed on bits: its counts and the gains stand as planes of 10,000 bits
each, and the members that two planes share count by the planes' powers of two.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from berthline.llm.rows import saved

BUCKETS = 10_000
#: Lower-cases A-Z and makes every other ASCII sign than letters and digits a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Text bytes split into words at once.
AT_ONCE = 1_000_000
#: Documents whose counts are turned into planes together.
TOGETHER = 64


def _buckets(text: str | None) -> Iterator[np.ndarray]:
    """The bucket of every word of a text, in parts of bounded size; a word is never cut."""
    data, at = (text or "").encode().translate(FOLD), 0
    while at < len(data):
        end = data.find(b" ", at + AT_ONCE)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        yield np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS
        at = end


def _counts(text: str | None) -> np.ndarray:
    return sum((np.bincount(part, minlength=BUCKETS) for part in _buckets(text)), np.zeros(BUCKETS, dtype=np.int64))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all texts fall into each bucket; each task sends one row a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                for part in _buckets(text.as_py()):
                    total += np.bincount(part, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * s_all / ((s + 1.0) * t_all) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` bits of the last axis's values, as rows of 64-bit words, one row a bit."""
    rows = [np.packbits((values >> bit).astype(np.uint8) & 1, axis=-1) for bit in range(bits)]
    packed = np.stack(rows, axis=-2)
    room = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.pad(packed, room).view(np.uint64)


def plane_sums(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """The exact sum of ``counts * gains`` of every row of counts; gains are in two's complement."""
    bits = int(np.abs(gains).max()).bit_length() + 1
    own = planes(counts, max(1, int(counts.max()).bit_length()))
    powers = 1 << np.arange(own.shape[1])
    total = np.zeros(len(counts), dtype=np.int64)
    for bit, plane in enumerate(planes(gains, bits)):
        shared = np.bitwise_count(own & plane).sum(axis=-1, dtype=np.int64) @ powers
        total += (-shared if bit == bits - 1 else shared) << bit
    return total


def _weights(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch.slice(at, TOGETHER)
                counts = np.stack([_counts(text.as_py()) for text in some.column("text")])
                n = counts.sum(axis=1)
                weights = plane_sums(counts, gains) // np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(n), pa.array(weights)], ["doc_id", "n_features", "weight"])

    return run


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least: int = 20, seed: int = 2024) -> DataFrame:
    """Every document's weight and, for the ``percent`` drawn, their rank.

    Texts of ``docs (doc_id, text)`` with ``least`` words or more take part. The
    highest scores are drawn: the weight, which is the mean gain of a word's
    bucket, plus noise that follows from ``seed`` and the id, so that documents
    are drawn in proportion to their likeness to the texts of ``target``. Ties go
    to the smaller id, then to the longer text; repeated rows take a rank each. A
    null text has no words and weight 0. A missing id counts as an empty one in
    the noise and comes last in ties. Returns ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (null if undrawn), without other columns.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    rows = docs.select("doc_id", "text")
    schema = StructType([rows.schema["doc_id"], StructField("n_features", LongType()), StructField("weight", LongType())])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = saved(rows.mapInArrow(_weights(gains), schema).withColumn("score", F.col("weight") + noise), "scored")

    # Scores are whole numbers within bounds set by the gains, so there are few different ones at any size.
    able = F.col("n_features") >= least
    sizes = scored.where(able).groupBy("score").agg(F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    left, before = sum(row.n for row in sizes) * percent // 100, []
    drawn = left
    for row in sizes:
        if left > 0:
            before.append((row.score, drawn - left))
            left -= row.n
    lowest = before[-1][0] if before else None
    if lowest is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    near = able & (F.col("score") >= lowest)
    order = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"), F.desc("n_features"), "weight")
    ranks = scored.where(near).join(F.broadcast(docs.sparkSession.createDataFrame(before, "score long, before long")), "score")
    rank = F.col("before") + F.row_number().over(order)
    ranks = ranks.select(*scored.columns, F.when(rank <= drawn, rank).cast("long").alias("rank"))
    return ranks.unionByName(scored.where(~near).withColumn("rank", F.lit(None).cast("long")))
