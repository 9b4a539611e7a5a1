"""Port-table queries against plain SQL run by DuckDB, or a loop over all pairs."""

import pytest

from berthline.operators import ports_sql
from berthline.plans import jobs
from tests.conftest import duck_rows, rows_of
from tests.test_crowding import km

CASES = [
    ("port_boxes", jobs.port_boxes, ports_sql.PORT_BOXES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_query_matches_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert rows_of(job(spark, path)) == duck_rows(sql, path)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_overlapping_ports(spark, request, folder):
    path = request.getfixturevalue(folder)
    ports = sorted((p.port_code, p) for p in jobs.ports(spark, path).collect())
    want = [(a, b) for a, p in ports for b, q in ports if a < b and km(p.lat, p.lon, q.lat, q.lon) < p.radius_km + q.radius_km]
    assert rows_of(jobs.overlapping_ports(spark, path)) == want and want
