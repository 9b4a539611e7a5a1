"""Outage detection and the rejoining of visits it splits, on made-up pings."""

import datetime as dt

from berthline.operators.outages import feed_outages, join_split_visits

T0 = dt.datetime(2025, 11, 5, 0, 0, 0)


def minutes(m):
    return T0 + dt.timedelta(minutes=m)


def test_outage_found_when_vessels_fall_silent_together(spark):
    rows = []
    # Three moored vessels report every 3 minutes except 10:00-19:00.
    for mmsi in (1, 2, 3):
        for m in range(0, 24 * 60, 3):
            if not (600 <= m < 1140):
                rows.append((mmsi, "PORTA", minutes(m + mmsi / 10)))
    # At another port one vessel alone goes quiet: not an outage.
    for m in range(0, 24 * 60, 3):
        if not (300 <= m < 700):
            rows.append((9, "PORTB", minutes(m)))
    pings = spark.createDataFrame(rows, "mmsi long, port_code string, observed_at timestamp_ntz")
    out = feed_outages(pings).collect()
    assert [(r.port_code, r.vessels_across) for r in out] == [("PORTA", 3)]
    assert out[0].outage_start < minutes(600) and out[0].outage_end >= minutes(1140)


def test_pings_are_computed_once_for_all_uses(spark):
    rows = [(mmsi, "PORTA", minutes(m)) for mmsi in (1, 2) for m in (0, 300)]
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    schema = "mmsi long, port_code string, observed_at timestamp_ntz"
    pings = spark.createDataFrame(rows, schema).mapInPandas(counted, schema)
    assert [r.vessels_across for r in feed_outages(pings).collect()] == [2]
    assert seen.value == len(rows)


def test_split_visit_rejoined_across_outage(spark):
    cols = (
        "visit_id string, mmsi long, port_code string, visit_seq long, entered_at timestamp_ntz, "
        "exited_at timestamp_ntz, position_count long, at_rest_hours double, first_at_rest_at timestamp_ntz, "
        "last_at_rest_at timestamp_ntz, vessel_type_code int, starts_at_window_edge boolean, "
        "ends_at_window_edge boolean, has_identity_conflict boolean"
    )
    visits = spark.createDataFrame(
        [
            ("a", 1, "PORTA", 1, minutes(0), minutes(590), 100, 9.0, minutes(10), minutes(590), 70, False, False, False),
            ("b", 1, "PORTA", 2, minutes(1150), minutes(1400), 50, 4.0, minutes(1150), minutes(1390), 70, False, False, False),
            ("c", 1, "PORTA", 3, minutes(3000), minutes(3100), 5, 1.0, minutes(3000), minutes(3100), 70, False, True, False),
        ],
        cols,
    )
    outages = spark.createDataFrame(
        [("PORTA", minutes(595), minutes(1145))], "port_code string, outage_start timestamp_ntz, outage_end timestamp_ntz"
    )
    got = {r.visit_id: r for r in join_split_visits(visits, outages).collect()}
    assert set(got) == {"a", "c"}
    assert (got["a"].exited_at, got["a"].position_count, got["a"].merged_visits) == (minutes(1400), 150, 2)
    assert got["a"].at_rest_hours == 13.0 and got["c"].merged_visits == 1
