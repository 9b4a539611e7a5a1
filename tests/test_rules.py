"""The model's values and thresholds, computed by hand on reports made up for the tests."""

import datetime as dt
import hashlib
import struct

from berthline.operators.calls import qualify_visits
from berthline.operators.tracks import flag_spikes, identity_conflicts, in_scope, leg_speeds, vessel_profiles
from berthline.operators.visits import flag_conflicts, flag_window_edges
from berthline.plans.model import PortCallModel

DAY = dt.datetime(2024, 1, 14)
FEED = (
    "mmsi long, base_date_time timestamp_ntz, geometry binary, sog double, cog double, heading int, vessel_name string, "
    "imo string, call_sign string, vessel_type int, status int, length double, width double, draft double, "
    "transceiver string, feed_date date"
)


def at(hours, seconds=0):
    return DAY + dt.timedelta(hours=hours, seconds=seconds)


def report(mmsi, time, place, speed, kind):
    point = struct.pack("<BIdd", 1, 1, place[1], place[0])
    return (mmsi, time, point, speed, 0.0, 0, "NAME", "", "", kind, 0, 100.0, 20.0, 5.0, "A", time.date())


def test_one_stay_from_reports_to_call(spark):
    here, there, far = (0.0, 0.0), (0.0, 10.0), (20.0, 20.0)
    ports = spark.createDataFrame(
        [("HERE1", "Here", *here, 5.0), ("THERE", "There", *there, 5.0), ("FAR01", "Far", *far, 5.0)],
        "port_code string, port_name string, lat double, lon double, radius_km double",
    )
    rows = [
        report(9, at(-24), far, 0.0, 52),  # out of scope, but sets the data's first and last time
        report(9, at(48), far, 0.0, 52),
        report(1, at(8), here, 6.0, 70),
        report(1, at(8.5), here, 0.2, 70),
        report(1, at(8.5), here, 0.3, 70),  # a conflicting copy
        report(1, at(9), there, 0.1, 70),  # a position spike
        report(1, at(9.5), here, 0.5, 70),  # not below the limit, so not at rest
        report(1, at(10), here, 0.0, 70),
        report(1, at(16), here, 4.0, 70),  # a gap of exactly six hours stays in the visit
        report(1, at(22, 1), here, 7.0, 70),
    ]
    model = PortCallModel(spark.createDataFrame(rows, FEED), ports)
    assert sorted((r.visit_seq, r.position_count) for r in model.visits.collect()) == [(1, 5), (2, 1)]
    (call,) = model.calls.collect()
    assert call.port_call_id == hashlib.md5(b"1|HERE1|2024-01-14 08:00:00").hexdigest()
    assert (call.vessel_group, call.entered_at, call.exited_at) == ("cargo", at(8), at(16))
    assert (call.first_at_rest_at, call.last_at_rest_at) == (at(8.5), at(10))
    assert (call.time_in_port_hours, call.at_rest_hours, call.approach_minutes, call.is_complete) == (8.0, 7.0, 30.0, True)


def test_profile_and_scope(spark):
    positions = spark.createDataFrame(
        [(1, 80, "B", 90.0), (1, 70, "B", None), (1, None, "A", 95.0), (1, None, None, None)],
        "mmsi long, vessel_type_code int, vessel_name string, length_m double",
    ).selectExpr("*", "CAST(NULL AS STRING) AS imo")
    (row,) = vessel_profiles(positions).collect()
    assert (row.vessel_type_code, row.vessel_name, row.imo, row.length_m, row.ping_count) == (70, "B", None, 95.0, 4)

    vessels = spark.createDataFrame([(i, t) for i, t in enumerate((69, 70, 89, 90, None))], "mmsi long, vessel_type_code int")
    assert sorted(r.mmsi for r in in_scope(vessels.select("mmsi"), vessels).collect()) == [1, 2]


def test_only_a_lone_displaced_report_is_a_spike(spark):
    tracks = {1: "aabaa", 2: "baaaa", 3: "aabba", 4: "aaaab"}
    rows = [(m, at(i / 2), 0.0, 10.0 * (p == "b")) for m, places in tracks.items() for i, p in enumerate(places)]
    positions = spark.createDataFrame(rows, "mmsi long, observed_at timestamp_ntz, lat double, lon double")
    spikes = flag_spikes(leg_speeds(positions)).where("is_position_spike").collect()
    assert [(r.mmsi, r.observed_at) for r in spikes] == [(1, at(1))]


def test_conflict_needs_five_jumps_in_a_day(spark):
    jumps = [(1, at(h), 61.0) for h in range(4)] + [(1, at(5), 60.0)]
    jumps += [(2, at(h), 61.0) for h in range(5)]
    jumps += [(3, at(h), 61.0) for h in (21, 22, 23, 24, 25, 26)]
    tracks = spark.createDataFrame(jumps, "mmsi long, observed_at timestamp_ntz, knots_from_prev double")
    assert [tuple(r) for r in identity_conflicts(tracks).collect()] == [(2, DAY.date(), 5)]


def test_visit_flags(spark):
    window = spark.createDataFrame([(at(0), at(100))], "data_start timestamp_ntz, data_end timestamp_ntz")
    spans = [(1, at(6), at(94, -1)), (2, at(6, 1), at(94)), (3, at(6, 1), at(94, -1))]
    visits = spark.createDataFrame(spans, "mmsi long, entered_at timestamp_ntz, exited_at timestamp_ntz")
    flagged = flag_window_edges(visits, window).collect()
    assert {r.mmsi: (r.starts_at_window_edge, r.ends_at_window_edge) for r in flagged} == {1: (True, False), 2: (False, True), 3: (False, False)}

    days = [(1, at(24).date()), (1, at(48).date()), (2, at(-24).date())]
    conflicts = spark.createDataFrame(days, "mmsi long, conflict_date date")
    assert sorted((r.mmsi, r.has_identity_conflict) for r in flag_conflicts(visits, conflicts).collect()) == [(1, True), (2, False), (3, False)]


def test_a_call_needs_an_hour_of_rest(spark):
    rows = [(1, 3599 / 3600, False), (2, 1.0, False), (3, 5.0, True)]
    visits = spark.createDataFrame(rows, "mmsi long, at_rest_hours double, has_identity_conflict boolean")
    assert [r.mmsi for r in qualify_visits(visits).collect()] == [2]
