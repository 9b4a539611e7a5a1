"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Documents with equal shingle sets form one class and go on as one. Classes
that agree in a band of their min-max signatures share a bucket. Each bucket
is filed under its most frequently met member, its hub, so that the many
buckets of one group of copies become one group. Within a group, links are
found by a search that compares only what is not yet reached; its result is
at most one link a member. A large group is cut into blocks, and every pair
of blocks is a task of bounded size, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.llm.components import components
from berthline.llm.rolling import chunks, mix
from berthline.llm.rows import saved
from berthline.llm.shingles import minmax_bands, shingle_sets

SHINGLE = 5
SIMILARITY = 80
#: Two sets of similarity 0.8 miss all 32 bands of 5 values with a probability of 3e-6, those of 0.85 with 7e-9.
BANDS = 32
ROWS = 5
#: Text bytes handled at once; one longer document is taken alone.
CHUNK_BYTES = 250_000
#: Shingles of a group that one block may hold.
BLOCK = 1_000_000


def _signatures(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column("text"), CHUNK_BYTES):
                hashes, bounds = shingle_sets(texts, shingle)
                sizes = np.diff(bounds)
                sums = np.append(np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64))
                keys = np.zeros((len(texts), BANDS), dtype=np.uint64)
                keys[sizes > 0] = minmax_bands(hashes, bounds, BANDS, ROWS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(texts.first, len(texts)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64)),
                    ],
                    ["id", "shingles", "digest", "bands"],
                )

    return run


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column("text"), CHUNK_BYTES):
                hashes, bounds = shingle_sets(texts, shingle)
                sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(texts.first, len(texts)), pa.array(sets, pa.binary())], ["id", "hashes"])

    return run


def group_links(sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """A link for each set but one of every group that ``similarity`` percent connects.

    Sets wait until a reached one links to them, so each comparison is of a
    reached set with those still waiting.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    present = np.zeros(int(codes.max()) + 1, dtype=np.int32)
    waiting, reached, links = np.arange(len(sets)), [], []
    flat, starts = codes, np.cumsum(sizes) - sizes
    while len(waiting):
        if not reached:
            reached.append(int(waiting[0]))
            near = np.arange(len(waiting)) == 0
        else:
            at = reached.pop()
            present[own[at]] = 1
            common = np.add.reduceat(present[flat], starts)
            present[own[at]] = 0
            near = 100 * common >= similarity * (sizes[at] + sizes[waiting] - common)
            links += [(at, int(i)) for i in waiting[near]]
            reached += waiting[near].tolist()
        if near.any():
            waiting = waiting[~near]
            flat = np.concatenate([own[i] for i in waiting]) if len(waiting) else flat
            starts = np.cumsum(sizes[waiting]) - sizes[waiting]
    return links


def _linked(similarity: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        links = group_links([np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in group.column("hashes").combine_chunks()], similarity)
        pairs = ids[np.array(links, dtype=np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs (doc_id, text)``.

    Documents are linked if their sets of ``shingle``-word shingles have a
    Jaccard similarity of ``similarity`` percent or more. A component is named
    by the smallest id reachable over links, and that document is kept. A null
    or empty text is linked with nothing. A row without an id is kept, without
    a component. Repeated rows share their id and so their result.
    """
    source = docs.select(F.col("doc_id").alias("id"), "text")
    signed = saved(source.mapInArrow(_signatures(shingle), "id long, shingles long, digest long, bands array<long>"), "signatures")

    known = signed.where("id IS NOT NULL AND shingles > 0")
    classes = saved(known.groupBy("shingles", "digest").agg(F.min("id").alias("first"), F.any_value("bands").alias("bands")), "classes")
    buckets = classes.select(F.col("first").alias("id"), F.explode("bands").alias("band"), "shingles")
    shared = buckets.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    buckets = saved(buckets.join(shared, "band"), "buckets")
    met = buckets.groupBy("id").agg(F.sum("members").alias("met"))
    hubs = buckets.join(met, "id").groupBy("band").agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("hub"))
    groups = saved(buckets.join(hubs, "band").select("hub", "id", "shingles").distinct(), "groups")

    sets = saved(source.join(groups.select("id").distinct().hint("merge"), "id").distinct().mapInArrow(_sets(shingle), "id long, hashes binary"), "sets")
    blocks = groups.groupBy("hub").agg(F.ceil(F.sum("shingles") / BLOCK).alias("blocks"))
    placed = groups.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "id", "hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    links = cells.join(sets, "id").groupBy("hub", "low", "high").applyInArrow(_linked(similarity), "a long, b long")
    found = components(links)

    members = known.join(classes.drop("bands"), ["shingles", "digest"]).select("id", "first")
    named = members.join(found.withColumnRenamed("id", "first"), "first", "left").select("id", F.coalesce("component", "first").alias("component")).distinct()
    return (
        signed.select("id", "shingles")
        .join(named, "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("shingles").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
        )
    )
