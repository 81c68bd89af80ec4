"""Each job against its DuckDB reference statement, on the small and the odd feed folders."""

import pytest

from ordermill.plans import deliveries, loading, loyalty
from ordermill.plans.reference_sql import available, reference_sql
from ordermill.streaming import jobs as streams
from tests.compare import duckdb_for, rows_differ

MODULES = [loading, loyalty, deliveries, streams]

# Speeds are rounded once in exact decimals here and in doubles by DuckDB;
# they may differ by one unit in the last place on exact ties.
TOLERANCES = {
    "delivery_report": {8: 0.1001},
    "delivery_report_legacy": {8: 0.1001},
    "courier_scorecard": {6: 0.1001},
    "courier_weekly_trend": {4: 0.1001},
    "delivery_speed": {3: 0.0101},
}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_for(folder)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, folder, duck, name, fresh_store):
    got = [tuple(r) for r in job(name)(spark, folder).collect()]
    expected = duck.execute(reference_sql(name)).fetchall()
    assert rows_differ(got, expected, tolerances=TOLERANCES.get(name)) is None


@pytest.mark.parametrize("name", ["volume_by_hour", "avg_pickup_minutes", "clean_deliveries", "daily_order_summary",
                                  "stream_volume_by_hour"])
def test_wall_clock_results_ignore_the_session_time_zone(spark, data_root, name, fresh_store):
    folder = f"{data_root}/odd"
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in job(name)(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert rows_differ(got, duckdb_for(folder).execute(reference_sql(name)).fetchall()) is None
