"""Every data test on clean tables and on tables with violations made up for it."""

import datetime as dt
from types import SimpleNamespace

from berthline.plans import checks

SCHEMAS = {
    "positions": "mmsi long, observed_at timestamp_ntz, lat double, lon double",
    "vessels": "mmsi long",
    "port_positions": "port_code string",
    "visits": "visit_id string, mmsi long, port_code string, entered_at timestamp_ntz, exited_at timestamp_ntz, "
    "position_count long, at_rest_hours double, has_identity_conflict boolean",
    "calls": "port_call_id string, port_code string, vessel_group string, is_complete boolean, entered_at timestamp_ntz, "
    "first_at_rest_at timestamp_ntz, last_at_rest_at timestamp_ntz, exited_at timestamp_ntz",
    "ports": "port_code string, port_name string, lat double, lon double, radius_km double",
}


def at(hours):
    return dt.datetime(2024, 1, 14) + dt.timedelta(hours=hours)


STAY = (at(0), at(1), at(1), at(2))
CLEAN = {
    "positions": [(1, at(0), 0.0, 0.0), (1, at(1), 0.0, 0.0)],
    "vessels": [(1,)],
    "port_positions": [("HERE1",)],
    # The second visit starts as the first ends; the third rests longer than it lasts by less than the tolerance.
    "visits": [
        ("a", 1, "HERE1", at(0), at(2), 3, 1.0, False),
        ("b", 1, "THERE", at(2), at(4), 3, 1.0, False),
        ("g", 4, "HERE1", at(0), at(1), 3, 1.005, False),
    ],
    "calls": [("a", "HERE1", "cargo", True, *STAY), ("b", "THERE", "tanker", False, *STAY)],
    "ports": [("HERE1", "Here", 0.0, 0.0, 5.0), ("THERE", "There", 0.0, 10.0, 5.0)],
}
PLANTED = {
    "positions": [(None, at(0), 0.0, 0.0), (2, None, 0.0, 0.0), (2, at(0), None, 0.0), (2, at(1), 0.0, None), (1, at(0), 0.0, 0.0)],
    "vessels": [(1,), (None,)],
    "port_positions": [(None,), ("OTHER",), ("OTHER",)],
    "visits": [
        ("c", 1, "THERE", at(1), at(3), 3, 1.0, False),
        ("d", 1, "THERE", at(1), at(3), 3, 1.0, True),
        ("e", 2, "HERE1", at(5), at(4), 3, -2.0, False),
        ("f", 3, "HERE1", at(0), at(1), 3, 1.02, False),
    ],
    "calls": [
        ("a", "HERE1", "cargo", True, *STAY),
        (None, "HERE1", "cargo", True, *STAY),
        ("c", None, "cargo", True, *STAY),
        ("d", "OTHER", "cargo", True, *STAY),
        ("e", "HERE1", None, True, *STAY),
        ("f", "HERE1", "fishing", True, *STAY),
        ("g", "HERE1", "cargo", None, *STAY),
        ("h", "HERE1", "cargo", True, at(1), at(0), at(1), at(2)),
    ],
    "ports": [("NEAR1", "Near", 0.05, 0.0, 5.0)],
}


def tables(spark, planted):
    rows = {name: CLEAN[name] + (PLANTED[name] if planted else []) for name in SCHEMAS}
    return SimpleNamespace(**{name: spark.createDataFrame(rows[name], schema) for name, schema in SCHEMAS.items()})


def test_clean_tables_pass(spark):
    found = {r.test_name: r.failures for r in checks.run_data_tests(tables(spark, False)).collect()}
    assert len(found) == 20 and not any(found.values())


def test_each_violation_is_counted(spark):
    found = {r.test_name: r.failures for r in checks.run_data_tests(tables(spark, True)).collect()}
    several = {"port_positions_port_code_known": 2, "visits_no_overlap": 2, "visits_times_ordered": 2}
    assert found == {name: several.get(name, 1) for name in found} and len(found) == 20


def test_violations_are_listed(spark):
    own = tables(spark, True)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert all(r.null_rows == 1 for r in checks.not_null_violations(own).collect())
    assert rows(checks.unique_violations(own)) == [("calls", "port_call_id", "a", 2), ("vessels", "mmsi", "1", 2)]
    assert rows(checks.reference_violations(own)) == [("calls", "OTHER", 1), ("port_positions", "OTHER", 2)]
    assert rows(checks.accepted_value_violations(own)) == [("fishing", 1)]
