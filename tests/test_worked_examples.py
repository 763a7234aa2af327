"""Small test cases with expected results computed by hand, independently of any SQL statement."""

from datetime import date, datetime, timedelta

import pytest

from cabcart.plans import (
    customers,
    demand,
    published_files,
    sales,
    shop_quality,
    trip_quality,
)
from cabcart.plans.weekday_runs import filter_trips_on_weekday, count_rows_per_run
from cabcart.schemas import PRODUCTS
from tests.comparison import assert_same_rows
from tests.samples import MONDAY, SUNDAY, TUESDAY

NAN = float("nan")


@pytest.mark.parametrize("resender", ["a-resend", "z_resend"])
def test_overlap_is_attributed_to_resent_file_regardless_of_name(trips, resender):
    files = {"b": [1, 2, 3, 4], "c": [5, 6], resender: [1, 1, 2, 5]}
    df = trips(
        *({"url": url, "zone": zone} for url, zones in files.items() for zone in zones)
    )
    expected = [(resender, "b", 2, 2 / 3, 0.5), (resender, "c", 1, 1 / 3, 0.5)]
    assert_same_rows(trip_quality.find_file_overlaps(df), expected)


def test_charge_matches_at_most_one_refund(trips):
    refund = {"total": -10.0}
    df = trips(
        {}, refund, refund, {"total": -4.0}, refund | {"vendor": 2}, {"vendor": 3}
    )
    expected = [(1, 3, 1, 24.0, 14.0), (2, 1, 0, 10.0, 10.0)]
    assert_same_rows(trip_quality.match_refunds(df), expected)


def test_reports_duplicate_orders_with_overstated_sales(frame):
    schema = (
        "id long, user_id long, product_id long, created_at timestamp_ntz, total double"
    )
    rows = [(id_, None, 7, MONDAY, 2.5) for id_ in (4, 2, 9)] + [
        (1, None, 7, TUESDAY, 2.5)
    ]
    duplicates_df = shop_quality.find_duplicate_orders(frame(schema, rows))
    assert_same_rows(duplicates_df, [(2, None, 7, MONDAY, 3, 5.0)])


def test_reports_only_totals_outside_one_cent_tolerance(frame):
    amount_fields = "subtotal double, tax double, discount double, total double"
    cases = [(10.0, 1.0, None, 11.01), (10.0, 1.0, 2.0, 9.0), (10.0, 1.0, 2.0, 11.0)]
    cases += [(None, 1.0, None, 5.0), (10.0, 1.0, None, NAN)]
    rows = [(id_, MONDAY, *case) for id_, case in enumerate(cases)]
    orders_df = frame(f"id long, created_at timestamp_ntz, {amount_fields}", rows)
    assert_same_rows(
        shop_quality.find_unbalanced_orders(orders_df), [(2, MONDAY, 11.0, 9.0, 2.0)]
    )


def test_null_duplicate_and_existing_ids_are_key_violations(frame):
    values = ["1", "2", "2", "3", "NULL", "'malformed'"]
    statements = [f"INSERT INTO products (id) VALUES ({value});" for value in values]
    dump_df = frame("line_id long, line_text string", enumerate(statements))
    existing = [(3,), (4,)]
    assert_same_rows(
        shop_quality.find_dump_key_violations(
            dump_df, PRODUCTS, frame("id long", existing)
        ).drop("table_name"),
        [(2, 2, 1, False), (3, 1, 3, True), (None, 1, 4, False)],
    )


def test_file_inventory_includes_unlisted_files(frame, trips):
    listed = "/yellow_2025-01.parquet"
    unlisted = "/backlog.parquet"
    html = f'<a href="{listed}"><a href="{listed}"><!-- <a href="{unlisted}"> -->'
    schema = "listing_id long, url string, fetched_at timestamp_ntz, html string"
    pages_df = frame(schema, [(1, "one", MONDAY, html), (2, "other", SUNDAY, html)])
    yellow_df = trips({"url": listed}, {"url": listed})
    green_df = trips({"url": unlisted})
    assert_same_rows(
        published_files.file_inventory(pages_df, yellow_df, green_df),
        [
            (listed, "yellow", "2025-01", 2, 2, SUNDAY),
            (unlisted, "green", "undated", 1, 0, None),
        ],
    )


def test_week_spans_monday_midnight_through_sunday(trips):
    midnight = MONDAY.replace(hour=0)
    df = trips(midnight, midnight - timedelta(microseconds=1), SUNDAY, None)
    assert_same_rows(
        count_rows_per_run(df).drop("taxi_type"),
        [(1, "Monday", 1), (7, "Sunday", 2), (None, None, 1)],
    )
    assert [filter_trips_on_weekday(df, weekday).count() for weekday in (0, 1, 6)] == [
        1,
        0,
        2,
    ]


def test_vendor_trend_counts_days_without_trips_as_zero(trips):
    df = trips(*(MONDAY + timedelta(days=day) for day in (0, 0, 6, 7)))
    assert_same_rows(
        demand.vendor_trend(df).drop("vendorid"),
        [
            (date(2025, 1, 6), 2, 2 / 7, 0, 2),
            (date(2025, 1, 12), 1, 3 / 7, 0, 3),
            (date(2025, 1, 13), 1, 2 / 7, 2, 4),
        ],
    )


def test_ytd_resets_at_year_boundary_but_previous_month_carries_over(frame):
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    order_totals = [(december, 5.0), (january, 2.0), (january, NAN), (march, 1.0)]
    rows = [
        (1, datetime(month.year, month.month, 9), total)
        for month, total in order_totals
    ]
    orders_df = frame("product_id long, created_at timestamp_ntz, total double", rows)
    products_df = frame("id long, category string, title string", [(1, "a", None)])
    assert_same_rows(
        sales.monthly_sales(orders_df, products_df).drop("category"),
        [
            (december, 1, 5.0, None, 5.0),
            (january, 2, 2.0, 5.0, 2.0),
            (march, 1, 1.0, None, 3.0),
        ],
    )


def test_cohort_activity_counts_distinct_users_per_month(frame):
    signup = datetime(2024, 12, 31)
    next_month = datetime(2025, 1, 1)
    users = [(id_, None, signup) for id_ in range(4)]
    users_df = frame("id long, source string, created_at timestamp_ntz", users)
    orders = [
        (0, signup),
        (0, next_month),
        (0, MONDAY),
        (1, MONDAY),
        (2, datetime(2024, 11, 1)),
    ]
    orders_df = frame("user_id long, created_at timestamp_ntz", [*orders, (9, MONDAY)])
    df = customers.cohort_activity(users=users_df, orders=orders_df).drop(
        "source", "cohort_month"
    )
    assert_same_rows(df, [(0, 4, 1, 1, 0.25), (1, 4, 2, 3, 0.5)])
