"""The derived tables over the odd tables: NULLs, repeats and repeated keys."""

import pytest
from pyspark.sql import functions as F

from berthline.plans import jobs


@pytest.fixture(scope="module")
def odd_model(spark, odd_dir):
    return jobs.model(spark, odd_dir)


def test_keys_are_unique(odd_model):
    assert odd_model.positions.groupBy("mmsi", "observed_at").count().where("count > 1").count() == 0
    assert odd_model.vessels.groupBy("mmsi").count().where("count > 1").count() == 0
    assert odd_model.visits.groupBy("visit_id").count().where("count > 1").count() == 0


def test_tables_that_others_read_are_stored_by_column(odd_model):
    assert odd_model.calls.columns
    for table in (odd_model.positions, odd_model.vessels, odd_model.tracks):
        assert table.inputFiles() and all(name.endswith(".parquet") for name in table.inputFiles())


def test_calls_are_qualified_visits(odd_model):
    calls = odd_model.calls
    visits = odd_model.visits
    kept = visits.where((F.col("at_rest_hours") >= 1.0) & ~F.col("has_identity_conflict"))
    assert sorted(r[0] for r in calls.select("port_call_id").collect()) == sorted(
        r[0] for r in kept.select("visit_id").collect()
    )
    bad = calls.where(
        (F.col("entered_at") > F.col("first_at_rest_at"))
        | (F.col("first_at_rest_at") > F.col("last_at_rest_at"))
        | (F.col("last_at_rest_at") > F.col("exited_at"))
    )
    assert bad.count() == 0


def test_data_tests_run_on_odd_tables(spark, odd_dir):
    rows = jobs.run_data_tests(spark, odd_dir).collect()
    assert len(rows) == 20


def test_visit_positions_add_up(odd_model):
    per_visit = odd_model.sessions.groupBy("mmsi", "port_code", "visit_seq").count()
    total = per_visit.agg(F.sum("count")).first()[0] or 0
    assert total == (odd_model.visits.agg(F.sum("position_count")).first()[0] or 0)
    assert total == odd_model.port_positions.count()
