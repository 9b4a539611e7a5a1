"""Column functions against plain-Python computations."""

import math
import struct

from pyspark.sql import functions as F

from berthline.functions import blank_to_null, haversine_km, point_xy, round_half_away, strip_spaces, with_point_xy


def wkb_point(x, y, little=True):
    if little:
        return b"\x01" + struct.pack("<Idd", 1, x, y)
    return b"\x00" + struct.pack(">Idd", 1, x, y)


def test_point_decoding_both_byte_orders_and_bad_points(spark):
    cases = [
        (wkb_point(8.27, 53.41), (8.27, 53.41)),
        (wkb_point(-179.9999, 64.5, little=False), (-179.9999, 64.5)),
        (wkb_point(181.0, 91.0), (181.0, 91.0)),
        (wkb_point(float("nan"), float("nan")), (None, None)),  # empty point
        (b"\x01\x01\x00\x00\x00", (None, None)),  # truncated
        (b"\x01" + struct.pack("<I", 2) + b"\x00" * 16, (None, None)),  # not a point
        (None, (None, None)),
    ]
    df = spark.createDataFrame([(g,) for g, _ in cases], "g binary")
    x, y = point_xy(F.col("g"))
    got = [(r[0], r[1]) for r in df.select(x, y).collect()]
    assert got == [want for _, want in cases]


def test_haversine_matches_python(spark):
    pairs = [(53.41, 8.27, 55.3, 5.9), (0.0, 179.9, 0.0, -179.9), (64.1, -21.9, 64.2, -21.8), (10.0, 10.0, 10.0, 10.0)]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for (la1, lo1, la2, lo2), km in zip(pairs, got):
        p1, p2 = math.radians(la1), math.radians(la2)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
        assert math.isclose(km, 2 * 6371.0 * math.asin(math.sqrt(a)), rel_tol=1e-12, abs_tol=1e-9)


def test_text_cleaning_strips_unicode_spaces_not_tabs(spark):
    values = ["  MAERSK ", " EVER　", "\tTAB\t", "", "   ", " ", None, "mixed Case"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r[0], r[1]) for r in df.select(strip_spaces(F.col("v")), blank_to_null(F.col("v"))).collect()]
    assert got == [
        ("MAERSK", "MAERSK"),
        ("EVER", "EVER"),
        ("\tTAB\t", "\tTAB\t"),
        ("", None),
        ("", None),
        ("", None),
        (None, None),
        ("mixed Case", "mixed Case"),
    ]


def test_round_half_away_in_double_arithmetic(spark):
    values = [2.5, -2.5, 1.005, 0.125, 12.345, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_away(F.col("v"), 2)).collect()]

    def py(v):
        if v is None:
            return None
        s = v * 100.0
        return math.copysign(math.floor(abs(s) + 0.5), s) / 100.0

    assert got == [py(v) for v in values]


def test_point_decoding_is_exact_for_random_doubles(spark):
    import random

    rnd = random.Random(5)
    values = [rnd.uniform(-180, 180) for _ in range(300)] + [0.0, -0.0, 1e-310, -2.5e-320, 1e300, 5e-324]
    rows = [(wkb_point(v, -v, little=(i % 2 == 0)),) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g binary")
    x, y = point_xy(F.col("g"))
    got = [(r[0], r[1]) for r in df.select(x, y).collect()]
    assert got == [(v, -v) for v in values]


def test_hour_start_ignores_the_session_time_zone(spark):
    import datetime as dt

    from berthline.functions.numeric import hour_start

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 11, 5, 10, 47, 13),)], "t timestamp_ntz")
        out = df.select(hour_start(F.col("t")).alias("h"))
        assert out.schema["h"].dataType.simpleString() == "timestamp_ntz"
        assert out.first().h == dt.datetime(2025, 11, 5, 10, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_points_are_decoded_once_for_both_coordinates(spark):
    x, y = point_xy(F.col("g"))
    plan = spark.range(1).select(F.lit(wkb_point(1.0, 2.0)).alias("g"), F.rand()).select(x, y)._jdf.queryExecution().executedPlan().toString()
    assert "reflect" not in plan and plan.count("ArrowEvalPython") == 1


def test_filters_on_coordinates_do_not_decode_points_again(spark, capsys):
    rows = spark.createDataFrame([(1, wkb_point(8.0, 53.0))], "id long, g binary")
    found = with_point_xy(rows, "g").where("lat BETWEEN -90 AND 90").where("lon > 0")
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [tuple(r) for r in found.select("id", "lon", "lat").collect()] == [(1, 8.0, 53.0)]
