"""Profiling reports over the raw feed and the derived tables.

Raw-feed reports read the feed before landing and cleaning, with points
decoded (``decoded_feed``). Per-vessel sequences use the bucketed window
helpers, so a busy shared id does not serialise onto one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthline.functions.numeric import epoch_bucket, round_half_away, seconds_between
from berthline.operators.windows import with_neighbours
from berthline.params import DEFAULT_RULES, Rules

# Default area of the traffic reports: the approaches of the busiest port,
# lat 53.335..53.485 and lon 8.18..8.36, and cargo types 70..79.
DEFAULT_AREA = (53.335, 53.485, 8.18, 8.36)
DEFAULT_AREA_TYPES = (70, 79)


def _top(df: DataFrame, count_col: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``count_col``; ties by ``key`` ascending, NULL last."""
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last()).limit(k)


def _out_of_range(lat: Column, lon: Column) -> Column:
    """Latitude outside [-90, 90] or longitude outside [-180, 180]; NULL alone never counts."""
    return F.coalesce(~lat.between(-90.0, 90.0), F.lit(False)) | F.coalesce(~lon.between(-180.0, 180.0), F.lit(False))


def duplicate_summary(feed: DataFrame) -> DataFrame:
    """Repeated (mmsi, base_date_time) groups and their surplus rows (NULL if none)."""
    groups = feed.groupBy("mmsi", "base_date_time").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return groups.agg(
        F.count(F.lit(1)).alias("duplicated_groups"),
        F.sum(F.col("n") - 1).alias("extra_rows"),
    )


def speed_profile(feed: DataFrame, knots: float = 50.0) -> DataFrame:
    """Missing speeds, speeds over ``knots`` (the 102.3 code included) and the maximum."""
    return feed.agg(
        F.count_if(F.col("sog").isNull()).alias("sog_null"),
        F.count_if(F.col("sog") > F.lit(float(knots))).alias("sog_over_50"),
        F.max("sog").alias("sog_max"),
    )


def blank_profile(feed: DataFrame, column: str = "imo") -> DataFrame:
    """NULL and exactly-empty values of ``column``, without trimming."""
    return feed.agg(
        F.count_if(F.col(column).isNull()).alias(f"{column}_null"),
        F.count_if(F.col(column) == F.lit("")).alias(f"{column}_blank"),
    )


def invalid_coordinates(decoded: DataFrame) -> DataFrame:
    """Rows whose decoded position is out of range."""
    return decoded.agg(F.count_if(_out_of_range(F.col("lat"), F.col("lon"))).alias("n"))


def area_traffic(
    decoded: DataFrame,
    box: tuple[float, float, float, float] = DEFAULT_AREA,
    types: tuple[int, int] = DEFAULT_AREA_TYPES,
) -> DataFrame:
    """Rows inside the lat/lon ``box`` whose own vessel type is in ``types`` (inclusive)."""
    lat_lo, lat_hi, lon_lo, lon_hi = box
    return decoded.where(
        F.col("lat").between(lat_lo, lat_hi)
        & F.col("lon").between(lon_lo, lon_hi)
        & F.col("vessel_type").between(types[0], types[1])
    )


def busiest_vessels(area: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` vessels by reports, with a name, first and last report and speed range."""
    per_vessel = area.groupBy("mmsi").agg(
        F.min("vessel_name").alias("name"),
        F.count(F.lit(1)).alias("pings"),
        F.min("base_date_time").alias("first_seen"),
        F.max("base_date_time").alias("last_seen"),
        round_half_away(F.min("sog"), 1).alias("min_sog"),
        round_half_away(F.max("sog"), 1).alias("max_sog"),
    )
    return _top(per_vessel, "pings", "mmsi", k)


def duplicate_versions(decoded: DataFrame) -> DataFrame:
    """How many distinct (lat, lon, sog) versions each repeated key has, as a histogram.

    The triple is wrapped in a struct so triples holding NULLs count too.
    """
    groups = (
        decoded.groupBy("mmsi", "base_date_time")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.struct("lat", "lon", "sog")).alias("distinct_versions"),
        )
        .where(F.col("n") > 1)
    )
    return groups.groupBy("distinct_versions").agg(F.count(F.lit(1)).alias("groups")).orderBy("distinct_versions")


def overspeed_by_type(feed: DataFrame, knots: float = 50.0, k: int = 8) -> DataFrame:
    """Top ``k`` vessel types by reports over ``knots``, with vessels and top speed."""
    per_type = (
        feed.where(F.col("sog") > F.lit(float(knots)))
        .groupBy("vessel_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("mmsi").alias("vessels"),
            round_half_away(F.max("sog"), 1).alias("max_sog"),
        )
    )
    return _top(per_type, "rows", "vessel_type", k)


def status_distribution(area: DataFrame) -> DataFrame:
    """Reports and distinct vessels per navigational status, most reports first."""
    return (
        area.groupBy("status")
        .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("mmsi").alias("ships"))
        .orderBy(F.col("pings").desc(), F.col("status").asc_nulls_last())
    )


def moving_vessels(area: DataFrame, fast: float = 5.0, slow: float = 0.5, k: int = 5) -> DataFrame:
    """Top ``k`` vessels by reports that went faster than ``fast`` and slower than ``slow``."""
    per_vessel = (
        area.groupBy("mmsi")
        .agg(
            F.min("vessel_name").alias("name"),
            F.count(F.lit(1)).alias("pings"),
            F.min("base_date_time").alias("first_seen"),
            F.max("base_date_time").alias("last_seen"),
            F.max("sog").alias("_max"),
            F.min("sog").alias("_min"),
        )
        .where((F.col("_max") > F.lit(float(fast))) & (F.col("_min") < F.lit(float(slow))))
        .select("mmsi", "name", "pings", "first_seen", "last_seen", round_half_away(F.col("_max"), 1).alias("max_sog"))
    )
    return _top(per_vessel, "pings", "mmsi", k)


# The order of a vessel's raw reports, NULLs last.
REPORT_ORDER = ["base_date_time", "sog", "status", "lat", "lon", "feed_date"]


def with_changes(decoded: DataFrame, at_rest_knots: float = 0.5, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reports with their ``state``, the previous report's time, and whether state or status ``changed`` since."""
    rows = decoded.where(F.col("mmsi").isNotNull() & F.col("base_date_time").isNotNull()).withColumn(
        "state",
        F.when(F.col("sog") < F.lit(float(at_rest_knots)), F.lit("at rest")).otherwise(F.lit("moving")),
    )
    n = with_neighbours(
        rows.select("mmsi", "base_date_time", "sog", "status", "lat", "lon", "feed_date", "state"),
        keys=["mmsi"],
        order=REPORT_ORDER,
        values=["state", "status", "base_date_time"],
        bucket_seconds=rules.track_bucket_seconds,
        most_rows=rules.max_bucket_rows,
    )
    changed = (
        F.col("prev_state").isNull()
        | (F.col("state") != F.col("prev_state"))
        | ~F.col("status").eqNullSafe(F.col("prev_status"))
    )
    return n.withColumn("changed", changed)


def state_changes(decoded: DataFrame, at_rest_knots: float = 0.5, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each vessel's first report and every report that changes state or status.

    State is 'at rest' below ``at_rest_knots`` and 'moving' otherwise (NULL
    speed is moving). Status changes are NULL-safe. Equal times are ordered
    by speed, status, lat, lon and feed day, NULLs last.
    """
    return with_changes(decoded, at_rest_knots, rules).where("changed").select(
        "mmsi",
        F.col("base_date_time").alias("t"),
        "state",
        "status",
        "sog",
        round_half_away(F.col("lat"), 4).alias("lat"),
        round_half_away(F.col("lon"), 4).alias("lon"),
    )


def follow_ship(decoded: DataFrame, mmsi: int | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One ship's stretches of unchanged state and status, with their reports and longest silence.

    Stretches are numbered by adding up changes within each time bucket and
    over the buckets before it, so a busy id is spread over many tasks.
    """
    ship = decoded.where(F.col("mmsi") == F.lit(mmsi).cast("long"))
    rows = with_changes(ship, rules=rules).withColumn("bucket", epoch_bucket(F.col("base_date_time"), rules.track_bucket_seconds))
    order = [F.col(c).asc_nulls_last() for c in REPORT_ORDER]
    within = Window.partitionBy("mmsi", "bucket").orderBy(*order, F.desc("changed")).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("mmsi").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("mmsi", "bucket").agg(F.count_if("changed").alias("n"))
    earlier = earlier.select("mmsi", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = rows.withColumn("own", F.count_if("changed").over(within)).join(earlier, ["mmsi", "bucket"])

    first = F.max(F.when(F.col("changed"), F.struct("state", "status", "lat", "lon")))
    stretches = numbered.groupBy("mmsi", (F.col("earlier") + F.col("own")).alias("seq")).agg(
        F.min("base_date_time").alias("t_from"),
        F.max("base_date_time").alias("t_to"),
        first.alias("first"),
        F.count("*").alias("pings"),
        F.max(seconds_between(F.col("prev_base_date_time"), F.col("base_date_time"))).alias("longest_gap"),
    )
    place = [round_half_away(F.col(f"first.{c}"), 4).alias(c) for c in ("lat", "lon")]
    return stretches.select("mmsi", "seq", "t_from", "t_to", "first.state", "first.status", *place, "pings", "longest_gap")


def report_gaps(
    rows: DataFrame, time_col: str, rules: Rules = DEFAULT_RULES, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Seconds since the vessel's previous row, as ``gap`` (NULL on its first row)."""
    n = with_neighbours(
        rows.select("mmsi", time_col, *extra),
        keys=["mmsi"],
        order=[time_col],
        values=[time_col],
        bucket_seconds=rules.track_bucket_seconds,
        most_rows=rules.max_bucket_rows,
    )
    return n.select("mmsi", *extra, seconds_between(F.col("prev_" + time_col), F.col(time_col)).alias("gap"))


def gap_statistics(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per vessel, exact median, 95th percentile (whole seconds) and maximum report gap.

    All three are NULL for a vessel with a single report.
    """
    gaps = report_gaps(feed.where(F.col("mmsi").isNotNull() & F.col("base_date_time").isNotNull()), "base_date_time", rules)
    return gaps.groupBy("mmsi").agg(
        round_half_away(F.percentile(F.col("gap"), 0.5), 0).alias("median_gap"),
        round_half_away(F.percentile(F.col("gap"), 0.95), 0).alias("p95_gap"),
        F.max("gap").alias("max_gap"),
    )


def approx_gap_percentiles(feed: DataFrame, accuracy: int = 1000, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per vessel with a gap, approximate median and p95 gaps and the exact maximum.

    ``percentile_approx`` returns a member of the data with rank error at
    most about n/accuracy, in bounded memory per vessel.
    """
    gaps = report_gaps(feed.where(F.col("mmsi").isNotNull() & F.col("base_date_time").isNotNull()), "base_date_time", rules)
    q = F.percentile_approx(F.col("gap"), [0.5, 0.95], accuracy)
    return (
        gaps.where(F.col("gap").isNotNull())
        .groupBy("mmsi")
        .agg(q.alias("_q"), F.max("gap").alias("max_gap"))
        .select("mmsi", F.col("_q")[0].alias("median_gap"), F.col("_q")[1].alias("p95_gap"), "max_gap")
    )


def fleet_gap_distribution(positions: DataFrame, vessels: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report gaps of cleaned positions per vessel type, to choose the visit gap from data."""
    gaps = report_gaps(positions, "observed_at", rules).where(F.col("gap").isNotNull())
    typed = gaps.join(vessels.select("mmsi", "vessel_type_code"), "mmsi", "inner")
    return typed.groupBy("vessel_type_code").agg(
        F.count_distinct("mmsi").alias("vessels"),
        F.count(F.lit(1)).alias("gaps"),
        F.percentile(F.col("gap"), 0.5).alias("median_gap"),
        F.percentile(F.col("gap"), 0.95).alias("p95_gap"),
        F.percentile(F.col("gap"), 0.99).alias("p99_gap"),
        F.max("gap").alias("max_gap"),
        F.avg((F.col("gap") > F.lit(rules.visit_gap_seconds)).cast("double")).alias("share_over_6h"),
    )


def late_report_counts(feed: DataFrame) -> DataFrame:
    """Reports filed under a feed day other than their own report date."""
    rows = feed.where(F.col("base_date_time").isNotNull()).withColumn("report_date", F.to_date("base_date_time"))
    return (
        rows.where(F.col("report_date") != F.col("feed_date"))
        .groupBy("feed_date", "report_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("mmsi").alias("vessels"))
    )


def daily_feed_profile(decoded: DataFrame, knots: float = 50.0) -> DataFrame:
    """Per feed day: rows, repeated keys and surplus, speed, IMO and position problems.

    One pass: counts are first summed per (day, mmsi, time) key, which
    also yields the repeats, then per day.
    """
    per_key = decoded.groupBy("feed_date", "mmsi", "base_date_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("sog").isNull()).alias("sog_null"),
        F.count_if(F.col("sog") > F.lit(float(knots))).alias("sog_over_50"),
        F.count_if(F.col("imo").isNull()).alias("imo_null"),
        F.count_if(F.col("imo") == F.lit("")).alias("imo_blank"),
        F.count_if(_out_of_range(F.col("lat"), F.col("lon"))).alias("invalid_coordinates"),
    )
    return per_key.groupBy("feed_date").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("n") > 1).alias("duplicated_groups"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0).cast("long")).alias("extra_rows"),
        F.sum("sog_null").alias("sog_null"),
        F.sum("sog_over_50").alias("sog_over_50"),
        F.sum("imo_null").alias("imo_null"),
        F.sum("imo_blank").alias("imo_blank"),
        F.sum("invalid_coordinates").alias("invalid_coordinates"),
    )


def spike_summary(tracks: DataFrame) -> DataFrame:
    """Positions checked for spikes, spikes found, and vessels having any."""
    spike = F.col("is_position_spike")
    return tracks.agg(
        F.count(F.lit(1)).alias("positions_checked"),
        F.count_if(spike).alias("spikes"),
        F.count_distinct(F.when(spike, F.col("mmsi"))).alias("vessels_with_spikes"),
    )


def hourly_port_pings(port_positions: DataFrame) -> DataFrame:
    """Port positions per port, day and UTC hour; empty hours are absent."""
    return port_positions.groupBy(
        F.to_date("observed_at").alias("day"),
        F.hour("observed_at").cast("int").alias("hour_utc"),
        "port_code",
    ).agg(F.count(F.lit(1)).alias("pings"))


def hourly_port_counts(port_positions: DataFrame, day, port_codes: list[str]) -> DataFrame:
    """Pings per UTC hour of ``day`` with one column per port, to spot feed outages.

    Empty cells are 0; hours with no pings anywhere are absent.
    """
    rows = port_positions.where(F.to_date("observed_at") == F.lit(day).cast("date"))
    table = rows.groupBy(F.hour("observed_at").cast("int").alias("hour_utc")).pivot("port_code", port_codes).count()
    return table.fillna(0).orderBy("hour_utc")


def approx_daily_port_vessels(port_positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vessels per port and day (HyperLogLog++)."""
    return port_positions.groupBy("port_code", F.to_date("observed_at").alias("day")).agg(
        F.approx_count_distinct("mmsi", rsd).alias("vessels")
    )
