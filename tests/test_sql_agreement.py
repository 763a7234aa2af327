"""Compare each entry point with its reference SQL query on typical, dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cabcart.entry_points import entry_points
from cabcart.session import overridden
from cabcart.sqlfiles import has_sql, load_sql
from tests.comparison import assert_matches_sql
from tests.inspection import physical_plan

ENTRY_POINTS = entry_points()

# Entry point -> (reference query for the deterministic columns, nondeterministic columns to drop).
PARTIALLY_DETERMINISTIC_CASES = {
    "trip_ingest_job": ("trips_of_listed_files", ["extraction_time", "load_time"]),
    "duplicate_product_titles": ("products_sharing_a_title", ["row_num"]),
    "rejected_dump_statements": ("unusable_statements", ["reason"]),
}
SQL_CASES = {
    name: (name, []) for name in ENTRY_POINTS if has_sql(name)
} | PARTIALLY_DETERMINISTIC_CASES


def check(spark, folder, name):
    query_name, ignored_columns = SQL_CASES[name]
    result = ENTRY_POINTS[name](spark, folder)
    assert_matches_sql(result.drop(*ignored_columns), folder, load_sql(query_name))
    return result


def check_with_plan(spark, folder, name):
    plan = physical_plan(check(spark, folder, name))
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "Broadcast", "Python")
        if node in plan
    ]


def check_empty(spark, folder, name):
    if name == "trip_column_profile":
        assert {
            row.row_count for row in ENTRY_POINTS[name](spark, folder).collect()
        } == {0}
    elif name in SQL_CASES:
        check(spark, folder, name)
    else:
        assert ENTRY_POINTS[name](spark, folder).collect() == []


def run_checks_concurrently(check_fn, spark, folder, names):
    """Run checks concurrently, as one alone leaves most cores idle. Return one future per test."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_fn, spark, folder, name) for name in names}


@pytest.fixture(scope="module")
def on_usual_tables(spark, data_dir):
    return run_checks_concurrently(check, spark, data_dir, SQL_CASES)


@pytest.fixture(scope="module")
def on_rough_tables(spark, rough_dir):
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        return run_checks_concurrently(check_with_plan, spark, rough_dir, SQL_CASES)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    return run_checks_concurrently(check_empty, spark, empty_dir, ENTRY_POINTS)


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql_on_typical_data(on_usual_tables, name):
    on_usual_tables[name].result()


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql_on_dirty_data_without_broadcasts(on_rough_tables, name):
    on_rough_tables[name].result()


@pytest.mark.parametrize("name", ENTRY_POINTS)
def test_handles_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
