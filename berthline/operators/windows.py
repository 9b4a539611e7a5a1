"""Per-key ordered windows that stay balanced when one key is huge.

A plain ``Window.partitionBy('mmsi')`` sends every row of an id to one task.
AIS ids are heavily skewed (a shared default id can carry a large share of
all reports), so these helpers partition by the key *and* a time bucket.
Rows at the edge of a bucket get their neighbour from a small per-bucket
summary (one row per key and bucket), itself windowed per key. The
summary grows with the time span, not with the number of rows, so the
hot key is spread over as many tasks as it has buckets.

Keys must be non-NULL; the time column must be non-NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthline.functions.numeric import epoch_bucket, seconds_between
from berthline.operators.spatial import broadcast_if_small
from berthline.params import DEFAULT_RULES
from berthline.session import shared_dir

BUCKET = "_bucket"
#: Slices of a bucket that holds too many rows of one key.
SLICES = 60


def with_buckets(df: DataFrame, keys: Sequence[str], time_col: str, bucket_seconds: int, most_rows: int) -> DataFrame:
    """Add the time bucket of each row; buckets in which a key has over ``most_rows`` rows are cut into ``SLICES``.

    Bucket numbers keep the order of time, whether cut or not.
    """
    fine = epoch_bucket(F.col(time_col), bucket_seconds // SLICES)
    rows = df.withColumn(BUCKET, fine - F.pmod(fine, F.lit(SLICES)))
    shared_dir(df.sparkSession)
    busy = rows.groupBy(*keys, BUCKET).count().where(F.col("count") > most_rows).drop("count").checkpoint()
    busy = broadcast_if_small(busy.withColumn("_busy", F.lit(True)), DEFAULT_RULES.max_broadcast_rows)
    found = rows.join(busy, [*keys, BUCKET], "left")
    return found.select(*df.columns, F.when(F.col("_busy"), fine).otherwise(F.col(BUCKET)).alias(BUCKET))


def _sort_fields(order: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-last sort key of ``order`` as plain columns.

    Each column becomes (is-null flag, value); the flag puts NULLs last
    both in a window ordering and in a struct comparison.
    """
    fields: list[Column] = []
    for i, name in enumerate(order):
        fields.append(F.col(name).isNull().alias(f"_n{i}"))
        fields.append(F.col(name).alias(f"_k{i}"))
    return fields


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket_seconds: int,
    prev_prefix: str = "prev_",
    next_prefix: str = "next_",
    most_rows: int | None = None,
) -> DataFrame:
    """Add ``prev_<v>`` and ``next_<v>`` for each of ``values``.

    They hold the value on the previous and next row of the same key in
    ``order`` (ascending, NULLs last; the first column is the time used for
    bucketing), or NULL at the ends of the key's sequence. With ``most_rows``,
    buckets that hold more rows of a key are cut (see ``with_buckets``).
    """
    keys = list(keys)
    part = keys + [BUCKET]
    if most_rows is None:
        bucketed = df.withColumn(BUCKET, epoch_bucket(F.col(order[0]), bucket_seconds))
    else:
        bucketed = with_buckets(df, keys, order[0], bucket_seconds, most_rows)
    sort_cols = [c for i, name in enumerate(order) for c in (F.col(name).isNull(), F.col(name))]
    w = Window.partitionBy(*part).orderBy(*sort_cols)

    local = bucketed.select(
        "*",
        F.lag(F.lit(1)).over(w).isNull().alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        *[F.lag(v).over(w).alias(f"_lp{j}") for j, v in enumerate(values)],
        *[F.lead(v).over(w).alias(f"_ln{j}") for j, v in enumerate(values)],
    )

    edge = F.struct(*_sort_fields(order), *[F.col(v).alias(f"_v{j}") for j, v in enumerate(values)])
    summary = bucketed.groupBy(*part).agg(F.min(edge).alias("_head"), F.max(edge).alias("_tail"))
    ws = Window.partitionBy(*keys).orderBy(BUCKET)
    summary = summary.select(
        *part,
        F.lag("_tail").over(ws).alias("_prev_tail"),
        F.lead("_head").over(ws).alias("_next_head"),
    )

    joined = local.join(summary, on=part, how="inner")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_first"), F.col("_prev_tail")[f"_v{j}"]).otherwise(F.col(f"_lp{j}")).alias(prev_prefix + v)
            for j, v in enumerate(values)
        ],
        *[
            F.when(F.col("_last"), F.col("_next_head")[f"_v{j}"]).otherwise(F.col(f"_ln{j}")).alias(next_prefix + v)
            for j, v in enumerate(values)
        ],
    )
    return out


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: float,
    bucket_seconds: int,
) -> DataFrame:
    """Number gap-separated sessions per key.

    Adds ``seconds_since_prev`` and ``seconds_to_next`` (to the neighbouring
    rows of the key, NULL at the ends) and ``visit_seq``: 1 for the key's
    first row, plus one for every row whose gap to the previous one exceeds
    ``gap_seconds``. Times must be unique within a key.
    """
    keys = list(keys)
    part = keys + [BUCKET]
    t = F.col(time_col)
    bucketed = df.withColumn(BUCKET, epoch_bucket(t, bucket_seconds))
    w = Window.partitionBy(*part).orderBy(time_col)

    local = bucketed.select(
        "*",
        F.lag(time_col).over(w).alias("_lp"),
        F.lead(time_col).over(w).alias("_ln"),
    ).withColumn(
        "_local_start",
        F.when(F.col("_lp").isNotNull() & (seconds_between(F.col("_lp"), t) > F.lit(gap_seconds)), 1).otherwise(0),
    )
    local = local.withColumn(
        "_local_run",
        F.sum("_local_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    summary = local.groupBy(*part).agg(
        F.min(time_col).alias("_head"),
        F.max(time_col).alias("_tail"),
        F.sum("_local_start").alias("_starts"),
    )
    ws = Window.partitionBy(*keys).orderBy(BUCKET)
    summary = summary.select(
        *part,
        F.lag("_tail").over(ws).alias("_prev_tail"),
        F.lead("_head").over(ws).alias("_next_head"),
        "_starts",
        "_head",
    )
    summary = summary.withColumn(
        "_head_start",
        F.when(
            F.col("_prev_tail").isNull() | (seconds_between(F.col("_prev_tail"), F.col("_head")) > F.lit(gap_seconds)),
            1,
        ).otherwise(0),
    )
    summary = summary.withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_starts") + F.col("_head_start")).over(
                ws.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_starts", "_head")

    joined = local.join(summary, on=part, how="inner")
    prev_t = F.coalesce(F.col("_lp"), F.col("_prev_tail"))
    next_t = F.coalesce(F.col("_ln"), F.col("_next_head"))
    return joined.select(
        *df.columns,
        seconds_between(prev_t, t).alias("seconds_since_prev"),
        seconds_between(t, next_t).alias("seconds_to_next"),
        (F.col("_offset") + F.col("_head_start") + F.col("_local_run")).cast("long").alias("visit_seq"),
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str], bucket_seconds: int, least: bool = False
) -> DataFrame:
    """Replace each of ``columns`` by its sum over the key's rows up to each row, or by its ``least`` value.

    Times must be unique within a key.
    """
    part = [*keys, BUCKET]
    how, both = (F.min, F.least) if least else (F.sum, lambda a, b: a + F.coalesce(b, F.lit(0)))
    bucketed = df.withColumn(BUCKET, epoch_bucket(F.col(time_col), bucket_seconds))
    upto = Window.partitionBy(*part).orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.select("*", *(how(c).over(upto).alias(f"_local{j}") for j, c in enumerate(columns)))
    whole = bucketed.groupBy(*part).agg(*(how(c).alias(f"_whole{j}") for j, c in enumerate(columns)))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = whole.select(*part, *(how(f"_whole{j}").over(earlier).alias(f"_before{j}") for j in range(len(columns))))
    totals = {c: both(F.col(f"_local{j}"), F.col(f"_before{j}")) for j, c in enumerate(columns)}
    return local.join(before, part).select(*(totals[c].alias(c) if c in totals else F.col(c) for c in df.columns))


def last_before(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    values: Sequence[str],
    bucket_seconds: int,
) -> DataFrame:
    """As-of join: each row of ``left`` with ``values`` of the key's last row of ``right`` at or before it.

    The values are NULL where the key has no such row. Of several rows of one
    time, the greatest by ``values`` counts. A bucket without rows of ``right``
    takes the last one of the buckets before it, however long ago.
    """
    part = [*keys, BUCKET]
    found = F.struct(F.col(right_time).alias("_at"), *values)
    asked = left.select(*keys, F.col(left_time).alias("_t"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_left"))
    known = right.select(*keys, F.col(right_time).alias("_t"), F.lit(0).alias("_side"), found.alias("_found"))
    rows = asked.unionByName(known, allowMissingColumns=True).withColumn(BUCKET, epoch_bucket(F.col("_t"), bucket_seconds))

    upto = Window.partitionBy(*part).orderBy("_t", "_side", "_found").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("_local", F.last("_found", ignorenulls=True).over(upto)).where(F.col("_side") == 1)
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    tails = rows.groupBy(*part).agg(F.max("_found").alias("_tail"))
    carried = tails.select(*part, F.last("_tail", ignorenulls=True).over(earlier).alias("_carried"))
    joined = local.join(carried, part).withColumn("_found", F.coalesce("_local", "_carried"))
    return joined.select("_left.*", *(F.col("_found")[v].alias(v) for v in values))
