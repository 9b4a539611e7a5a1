"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``ais_feed.parquet`` (the raw feed, all days),
``ais_resend.parquet`` (a re-delivered feed file) and ``ports.parquet``
(the port geofences). Every job returns a DataFrame; only the landing and
build jobs write, and they write under the session's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthline.functions.sql import PORT_DISTANCE_PROFILE, register_functions
from berthline.operators import crowding, fleet, nearest, outages, outlines, overlaps, profiling, quality, summaries, traffic, waits
from berthline.operators.calls import CALL_COLUMNS, port_call_summary as summarize_calls
from berthline.operators.cleaning import valid_coordinates
from berthline.operators.spatial import match_ports, port_boxes as boxes_of
from berthline.operators.tracks import vessel_day_jumps as day_jumps
from berthline.params import DEFAULT_RULES
from berthline.plans import checks
from berthline.plans.build import SavedTables, build_tables
from berthline.plans.model import PortCallModel, landed_rows, near_port_rows
from berthline.session import fresh_dir
from berthline.sources.feed import decoded_feed, read_feed, read_ports, read_raw
from berthline.sources.landing import feed_day_span, land_days, land_feed, landed_counts, reland


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, f"{data_dir}/ais_feed.parquet")


def resend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, f"{data_dir}/ais_resend.parquet")


def ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ports(spark, f"{data_dir}/ports.parquet")


def model(spark: SparkSession, data_dir: str) -> PortCallModel:
    """The derived-table model over the feed rows landing would keep.

    Positions, vessels and tracks are checkpointed as soon as a later
    table needs them, so each is computed once per query.
    """
    return PortCallModel.from_feed(feed(spark, data_dir), ports(spark, data_dir), materialize=True)


def built(spark: SparkSession, data_dir: str) -> SavedTables:
    """The seven derived tables, each computed once and saved, for jobs that read several of them many times."""
    landed = near_port_rows(feed(spark, data_dir), ports(spark, data_dir))
    return build_tables(spark, landed, ports(spark, data_dir), fresh_dir(spark, "tables"))


# Feed and landing.


def decode_feed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its WKB point decoded into lon and lat."""
    return decoded_feed(feed(spark, data_dir))


def port_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each port's ingest box: radius plus a 10 km buffer."""
    return boxes_of(ports(spark, data_dir))


def near_port_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows inside any port's ingest box: the landing filter."""
    return landed_rows(feed(spark, data_dir), ports(spark, data_dir))


def land_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every feed day into a fresh day-partitioned layer; rows per day."""
    return land_feed(spark, feed(spark, data_dir), ports(spark, data_dir), fresh_dir(spark, "raw"))


def reland_resent_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed, then land the re-delivered day(s) again from the new file."""
    root = fresh_dir(spark, "raw")
    p = ports(spark, data_dir)
    days = feed_day_span(feed(spark, data_dir))
    land_days(spark, feed(spark, data_dir), p, root, days)
    again = reland(spark, resend(spark, data_dir), p, root)
    stored = sorted(set(days) | set(again))
    return landed_counts(spark, root, stored).withColumn(
        "source", F.when(F.col("feed_date").isin(again), F.lit("resend")).otherwise(F.lit("feed"))
    )


def build_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the seven derived tables; their row counts."""
    return built(spark, data_dir).row_counts()


def add_days_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first week and build, then land the rest and rebuild; final calls."""
    f, p = feed(spark, data_dir), ports(spark, data_dir)
    raw_root, tables_root = fresh_dir(spark, "raw"), fresh_dir(spark, "tables")
    days = feed_day_span(f)
    land_days(spark, f, p, raw_root, days[:7])
    build_tables(spark, read_raw(spark, raw_root), p, tables_root)
    land_days(spark, f, p, raw_root, days[7:])
    return build_tables(spark, read_raw(spark, raw_root), p, tables_root).calls.select(*CALL_COLUMNS)


def reland_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port calls rebuilt after the re-delivered day replaced its first landing."""
    p = ports(spark, data_dir)
    raw_root, tables_root = fresh_dir(spark, "raw"), fresh_dir(spark, "tables")
    land_feed(spark, feed(spark, data_dir), p, raw_root)
    reland(spark, resend(spark, data_dir), p, raw_root)
    return build_tables(spark, read_raw(spark, raw_root), p, tables_root).calls.select(*CALL_COLUMNS)


# Derived tables.


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned positions: one row per vessel and time."""
    return model(spark, data_dir).positions


def vessel_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vessel with its most common attributes."""
    return model(spark, data_dir).vessels


def position_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cargo and tanker tracks with leg speeds and spike flags."""
    return model(spark, data_dir).tracks


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel-days with more than four impossible jumps."""
    return model(spark, data_dir).conflicts


def port_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted in-scope pings inside a port circle, with the distance."""
    return model(spark, data_dir).port_positions


def data_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last report time over all cleaned positions."""
    return model(spark, data_dir).window


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port positions numbered into visits per vessel and port."""
    return model(spark, data_dir).sessions.select(
        "mmsi", "port_code", "observed_at", "sog_knots", "seconds_since_prev", "seconds_to_next", "visit_seq"
    )


def port_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit with rest time, id and flags."""
    return model(spark, data_dir).visits


def port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ships stopped in which port and for how long."""
    return model(spark, data_dir).calls


def port_call_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The port calls that the re-delivered day adds, removes or changes."""
    return traffic.call_changes(port_calls(spark, data_dir), reland_and_rebuild(spark, data_dir))


# Reports over derived tables.


def voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships' voyages from port to port, with their sailing time."""
    return traffic.voyages(port_calls(spark, data_dir))


def port_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships in port, arrivals and departures per port and hour."""
    return traffic.port_occupancy(port_calls(spark, data_dir))


def cargo_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports that cargo landed by each port call can reach within ten days."""
    calls = port_calls(spark, data_dir).checkpoint()
    return traffic.cargo_reach(calls, traffic.voyages(calls))


def port_range_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships and median speed per port for every range of days, from stored daily summaries."""
    root = fresh_dir(spark, "summaries")
    summaries.store_summaries(model(spark, data_dir).port_positions, root)
    return summaries.range_estimates(summaries.read_summaries(spark, root))


def port_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each port's outline around cargo ships and tankers at rest, and all traffic inside it."""
    m = model(spark, data_dir)
    conflicts = m.conflicts.select("mmsi", F.col("conflict_date").alias("day"))
    tracks = m.tracks.where(~F.col("is_position_spike") & (F.col("sog_knots") < m.rules.at_rest_knots)).withColumn("day", F.to_date("observed_at"))
    return outlines.port_outlines(tracks.join(conflicts, ["mmsi", "day"], "left_anti"), m.positions, m.ports, m.rules)


def port_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports by whole kilometres from each port's centre, in one SQL statement over the registered functions."""
    register_functions(spark, ports(spark, data_dir))
    feed(spark, data_dir).createOrReplaceTempView("ais_feed")
    return spark.sql(PORT_DISTANCE_PROFILE.format(feed="ais_feed", buffer=DEFAULT_RULES.ingest_buffer_km))


def arrival_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other ships in port, waiting outside or moving when each port call began."""
    m = model(spark, data_dir)
    return crowding.arrival_queue(m.calls, m.positions, m.ports, m.rules)


def rolling_port_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships and reports of the last 24 hours at each report in a port."""
    counts = crowding.rolling_ships(model(spark, data_dir).port_positions)
    return counts.withColumnsRenamed({"ships": "ships_24h", "positions": "positions_24h"})


def nearest_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three ports nearest to each reported position, offshore ones too."""
    key = ["mmsi", "base_date_time", "lat", "lon"]
    rows = decode_feed_points(spark, data_dir).select(*key).dropna(subset=["mmsi", "base_date_time"])
    return nearest.nearest_ports(valid_coordinates(rows).distinct(), ports(spark, data_dir))


def geofence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned position, of any type, matched to the port circles holding it."""
    m = model(spark, data_dir)
    return match_ports(m.positions, m.ports).select("mmsi", "observed_at", "port_code", "distance_to_port_km")


def implausible_speed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned positions whose reported speed is over 50 knots."""
    return model(spark, data_dir).positions.where(F.col("is_implausible_speed"))


def quarantined_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits held back from port calls by an identity conflict."""
    return model(spark, data_dir).visits.where(F.col("has_identity_conflict"))


def spike_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions checked for spikes, spikes, and vessels with spikes."""
    return profiling.spike_summary(model(spark, data_dir).tracks)


def vessel_day_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible incoming jumps and spikes per vessel and day."""
    return day_jumps(model(spark, data_dir).tracks)


def fleet_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of cleaned positions per vessel type."""
    m = model(spark, data_dir)
    vessels = m.vessels  # saves the positions
    return profiling.fleet_gap_distribution(m.positions, vessels)


def hourly_port_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port positions per port, day and UTC hour."""
    return profiling.hourly_port_pings(model(spark, data_dir).port_positions)


def hourly_port_counts(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Port positions per UTC hour of one day (the feed's first unless given), one column per port."""
    day = day or feed(spark, data_dir).agg({"feed_date": "min"}).first()[0]
    codes = sorted(r.port_code for r in ports(spark, data_dir).select("port_code").collect())
    return profiling.hourly_port_counts(model(spark, data_dir).port_positions, day, codes)


def approx_daily_port_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vessels per port and day."""
    return profiling.approx_daily_port_vessels(model(spark, data_dir).port_positions)


def port_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, completeness, vessels and stay per port and vessel group."""
    return summarize_calls(model(spark, data_dir).calls)


def visit_pairs(m: PortCallModel) -> DataFrame:
    """Overlapping visits of one vessel; the visits are saved first, as both sides of the pairs read them."""
    return overlaps.overlapping_visit_pairs(m.visits.checkpoint())


def overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All overlapping visit pairs with ports, times, pings and names."""
    m = model(spark, data_dir)
    return overlaps.overlap_report(visit_pairs(m), m.positions)


def overlap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The span covering each overlapping pair of visits."""
    m = model(spark, data_dir)
    return overlaps.overlap_windows(visit_pairs(m)).select(
        "mmsi", "t_from", "t_to", "a_port", "a_pings", "b_port", "b_pings"
    )


def overlap_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track rows around each overlapping pair, spikes included."""
    m = model(spark, data_dir)
    windows = overlaps.overlap_windows(visit_pairs(m))
    return overlaps.overlap_trace(windows, m.tracks, m.port_positions)


def anchorage_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each ship waited at anchor outside a port before its port call."""
    m = model(spark, data_dir)
    return waits.anchorage_waits(m.calls.checkpoint(), m.tracks, m.ports, m.rules)


def vessel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name each ship carried from when to when."""
    return fleet.name_history(model(spark, data_dir).positions)


def likely_cargo_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each ship is a cargo ship or tanker, judged by ships of known type."""
    m = model(spark, data_dir)
    vessels = m.vessels  # saves the positions
    return fleet.likely_in_scope(m.positions, vessels, m.rules)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports' silent spans that their usual traffic makes implausible."""
    m = model(spark, data_dir)
    return outages.feed_outages(match_ports(m.positions, m.ports), m.rules)


def outage_aware_port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port calls rejoined across feed outages and incomplete next to one."""
    m = model(spark, data_dir)
    visits = m.visits  # saves the positions
    found = outages.feed_outages(match_ports(m.positions, m.ports), m.rules).checkpoint()
    return outages.outage_aware_port_calls(visits, found, m.vessels, m.ports, m.rules)


# Data tests.


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the ten required columns."""
    return checks.not_null_violations(built(spark, data_dir))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values in the columns that must be unique."""
    return checks.unique_violations(built(spark, data_dir))


def reference_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown port codes in port positions and calls."""
    return checks.reference_violations(built(spark, data_dir))


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel groups of calls other than cargo and tanker."""
    return checks.accepted_value_violations(model(spark, data_dir))


def repeated_ping_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel-time pairs repeated in the cleaned positions."""
    return quality.check_one_ping(model(spark, data_dir).positions)


def overlapping_trusted_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping pairs of one vessel's visits, neither quarantined."""
    return overlaps.trusted_overlaps(visit_pairs(model(spark, data_dir)))


def visit_time_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits ending before they start or resting longer than they last."""
    return quality.check_visit_times(model(spark, data_dir).visits)


def milestone_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose milestones are out of order."""
    return quality.check_milestones(model(spark, data_dir).calls)


def overlapping_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of port circles that overlap."""
    return quality.check_port_overlap(ports(spark, data_dir))


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row counts of all twenty data tests."""
    return checks.run_data_tests(built(spark, data_dir))


# Raw-feed profiling.


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated vessel-time keys in the raw feed and their surplus rows."""
    return profiling.duplicate_summary(feed(spark, data_dir))


def speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and excessive speeds in the raw feed, and the highest."""
    return profiling.speed_profile(feed(spark, data_dir))


def imo_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and empty IMO numbers in the raw feed."""
    return profiling.blank_profile(feed(spark, data_dir), "imo")


def invalid_coordinate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed rows whose decoded position is out of range."""
    return profiling.invalid_coordinates(decoded_feed(feed(spark, data_dir)))


def area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports of cargo vessels inside the default area; the scan leaves out other types before points are decoded."""
    cargo = feed(spark, data_dir).where(F.col("vessel_type").between(*profiling.DEFAULT_AREA_TYPES))
    return profiling.area_traffic(decoded_feed(cargo))


def busiest_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five vessels by reports in the default area."""
    return profiling.busiest_vessels(area_traffic(spark, data_dir))


def duplicate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct position-and-speed versions of repeated raw keys."""
    return profiling.duplicate_versions(decoded_feed(feed(spark, data_dir)))


def overspeed_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel types with the most raw reports over 50 knots."""
    return profiling.overspeed_by_type(feed(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and vessels per navigational status in the default area."""
    return profiling.status_distribution(area_traffic(spark, data_dir))


def moving_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top vessels in the default area that both moved fast and stood still."""
    return profiling.moving_vessels(area_traffic(spark, data_dir))


def state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports where a vessel switches between at rest and moving or changes status."""
    return profiling.state_changes(decoded_feed(feed(spark, data_dir)))


def follow_ship(spark: SparkSession, data_dir: str, mmsi: int | None = None) -> DataFrame:
    """One ship's stretches of unchanged state and status; the ship with the most port calls unless given."""
    if mmsi is None:
        busiest = port_calls(spark, data_dir).groupBy("mmsi").count().orderBy(F.desc("count"), "mmsi").first()
        mmsi = busiest and busiest.mmsi
    return profiling.follow_ship(decoded_feed(feed(spark, data_dir).where(F.col("mmsi") == F.lit(mmsi))), mmsi)


def gap_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel, exact median, p95 and maximum gap between raw reports."""
    return profiling.gap_statistics(feed(spark, data_dir))


def approx_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel, approximate median and p95 raw report gaps, exact maximum."""
    return profiling.approx_gap_percentiles(feed(spark, data_dir))


def late_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports filed under another day than their report date."""
    return profiling.late_report_counts(feed(spark, data_dir))


def daily_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed day: rows, repeats, speed, IMO and position problems."""
    return profiling.daily_feed_profile(decoded_feed(feed(spark, data_dir)))
