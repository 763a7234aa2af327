"""Test row ordering and edge cases in the standard retail reports, and the job that writes them."""

from collections import defaultdict
from datetime import date

import pytest

from cabcart.errors import KeyViolation
from cabcart.jobs.retail import ReportSettings, overwrite_shop_tables, store_reports
from cabcart.plans import retail_reports as reports
from cabcart.plans.trip_marts import vendor_tip_stats
from cabcart.schemas import PRODUCTS, USERS
from cabcart.sinks.shop import ShopDatabase
from cabcart.sinks.versioned import read_published
from tests.comparison import assert_same_rows, query
from tests.samples import MONDAY, SUNDAY


def test_low_rated_reviews_repeat_once_per_order(frame):
    products = frame("id long, category string", [(1, "Doohickey"), (2, "Doohickey")])
    orders = frame("product_id long", [(1,)] * 700 + [(None,)])
    reviews = frame(
        "id long, product_id long, created_at timestamp_ntz, body string, rating int",
        [
            (1, 1, MONDAY, "older", 3),
            (2, 1, SUNDAY, "newer", 1),
            (3, 1, None, "undated", 1),
            (4, 1, MONDAY, "too good", 4),
            (5, 2, MONDAY, "never ordered", 1),
        ],
    )
    result = reports.low_reviews_per_order(reviews, orders, products)
    bodies = [row.body for row in result.collect()]
    assert bodies == ["undated"] * 700 + ["newer"] * 700 + ["older"] * 700


def test_duplicate_titles_have_consecutive_row_numbers(spark, rough_dir):
    row_nums = defaultdict(list)
    for row in reports.duplicate_product_titles(spark, rough_dir).collect():
        row_nums[row.title, row.title_count].append(row.row_num)
    assert row_nums
    assert all(
        sorted(nums) == list(range(1, count + 1))
        for (_, count), nums in row_nums.items()
    )


def test_malformed_birth_dates_are_reported_and_excluded(
    spark, frame, tmp_path, caplog
):
    # Synthetic users, some with malformed birth dates.
    dates = [
        "1997-12-31",
        " 1998-01-01 ",
        None,
        "1999",
        "1999-02-30",
        "1999-2-3",
        "1999-02-03T",
    ]
    users = frame(
        "id long, name string, email string, address string, birth_date string",
        [
            (user_id, None, None, None, birth_date)
            for user_id, birth_date in enumerate(dates)
        ],
    )
    reports.publish_born_after(users, str(tmp_path))
    assert spark.table("users_born_after_1997").collect() == [
        (None, None, None, date(1998, 1, 1))
    ]
    assert "omits 4 users" in caplog.text
    assert_same_rows(read_published(spark, str(tmp_path)), list(enumerate(dates))[3:])


@pytest.mark.parametrize("ids", [[1, 2, 2], [1, None]])
def test_primary_key_violation_leaves_all_tables_unchanged(spark, frame, ids):
    shop = ShopDatabase.in_workspace(spark)
    overwrite_shop_tables(shop, {"products": frame("id long", [(9,)])})
    sources = {
        "products": frame("id long", [(1,)]),
        "reviews": frame("id long", zip(ids)),
    }
    with pytest.raises(KeyViolation, match="reviews.id"):
        overwrite_shop_tables(shop, sources)
    assert shop.read(PRODUCTS).select("id", "quantity").collect() == [(9, 5000)]


def test_stored_reports_are_overwritten_and_view_reflects_inserts(
    spark, frame, tmp_path
):
    shop = ShopDatabase.in_workspace(spark)
    prices = [29.99, 30.0, 50.0, 50.01, float("nan")]
    overwrite_shop_tables(
        shop, {"products": frame("id long, price double", enumerate(prices))}
    )
    stored_reports = store_reports(shop, str(tmp_path))
    assert len(stored_reports) == 11
    assert_same_rows(
        stored_reports["products_in_price_range"].select("price"), [(30.0,), (50.0,)]
    )

    stored_reports = store_reports(
        shop, str(tmp_path), ReportSettings(min_price=0, max_price=29.99)
    )
    assert_same_rows(
        stored_reports["products_in_price_range"].select("price"), [(29.99,)]
    )

    shop.insert(
        USERS, frame("id long, birth_date string", [(1, "2001-02-03"), (2, "2001")])
    )
    view = spark.table(shop.qualified("users_born_after_1997"))
    assert view.collect() == [(None, None, None, date(2001, 2, 3))]
