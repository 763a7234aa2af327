"""Compare reports that have no SQL equivalent with brute force, and check report query plans."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from cabcart.jobs.order_marts import approx_distinct_buyers
from cabcart.plans import (
    demand,
    retail_reports,
    routes,
    shop_quality,
    takings,
    trip_marts,
)
from cabcart.plans.sales import standing_when_ordered
from cabcart.plans.trip_quality import profile_numeric_columns
from cabcart.plans.trip_sample import stratified_trip_sample
from cabcart.sqlfiles import load_sql
from tests import brute_force
from tests.brute_force import match_key
from tests.comparison import assert_same_rows, query
from tests.inspection import physical_plan
from tests.samples import MONDAY, TUESDAY, WEDNESDAY


@pytest.fixture(params=["data_dir", "rough_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_by_key(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def test_similar_product_titles_match_brute_force(spark, folder):
    counts = Counter(
        match_key(title) for (title,) in query(folder, "SELECT title FROM products")
    )
    expected = [
        (title_a, title_b, counts[title_a], counts[title_b])
        for title_a, title_b in combinations(sorted(filter(None, counts)), 2)
        if brute_force.is_one_edit_apart(title_a, title_b)
    ]
    assert_same_rows(shop_quality.similar_product_titles(spark, folder), expected)


def test_duplicate_product_groups_match_brute_force(spark, folder):
    products = query(folder, "SELECT id, title, ean FROM products")
    records = [(id_, *map(match_key, keys)) for id_, *keys in products]
    labels = brute_force.connected_components(records)
    component_sizes = Counter(labels.values())
    expected = [(id_, label, component_sizes[label]) for id_, label in labels.items()]
    assert_same_rows(shop_quality.duplicate_product_groups(spark, folder), expected)


def test_duplicate_user_groups_match_brute_force(spark, folder):
    records = []
    signup_times = dict(query(folder, "SELECT id, created_at FROM shop_users"))
    for id_, *fields in query(
        folder, "SELECT id, email, name, birth_date FROM shop_users"
    ):
        email, name, birth_date = map(match_key, fields)
        has_name_and_birth_date = name and re.fullmatch(r"\d{4}-\d\d-\d\d", birth_date)
        records.append(
            (
                id_,
                "@" in email and email,
                has_name_and_birth_date and (name, birth_date),
            )
        )
    order_counts = Counter(
        user for (user,) in query(folder, "SELECT user_id FROM shop_orders")
    )

    labels = brute_force.connected_components(records)
    expected = [
        (
            label,
            len(ids),
            min(filter(None, map(signup_times.get, ids)), default=None),
            sum(order_counts[id_] for id_ in ids),
        )
        for (label,), ids in group_by_key(
            (label, id_) for id_, label in labels.items()
        ).items()
        if len(ids) > 1
    ]
    assert_same_rows(shop_quality.duplicate_user_groups(spark, folder), expected)


def test_zone_pagerank_matches_brute_force(spark, folder):
    sql = "SELECT pulocationid, dolocationid, count(*) FROM yellow_trips GROUP BY ALL"
    edges = query(folder, sql)
    expected = brute_force.pagerank([edge for edge in edges if None not in edge])
    scores = dict(routes.zone_flow_rank(spark, folder).collect())
    assert scores == pytest.approx(expected, abs=1e-10)


def test_zone_travel_times_match_brute_force(spark, folder):
    edges = query(folder, load_sql("typical_legs"))
    direct_costs = {(source, target): cost for source, target, cost in edges}
    expected = [
        (*path, direct_costs.get(path[:2]))
        for path in brute_force.shortest_paths(edges)
    ]
    assert_same_rows(routes.zone_travel_times(spark, folder), expected)


def test_approx_distinct_buyers_are_within_tolerance(spark, folder):
    exact = {
        row[:3]: row[3] for row in query(folder, load_sql("exact_distinct_buyers"))
    }
    estimated = {
        row[:3]: row.buyers for row in approx_distinct_buyers(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    sql = f"SELECT pulocationid, tip_amount FROM ({load_sql('clean_yellow_trips')})"
    zones = group_by_key(
        query(folder, f"{sql} WHERE payment_type = 1 AND tip_amount >= 0")
    )
    result = takings.approx_tip_quantiles(spark, folder).collect()
    assert {row[:1]: row.tip_count for row in result} == {
        key: len(zones[key]) for key in zones
    }
    for row in result:
        tips = zones[row[:1]]
        tolerance = 0.001 * row.tip_count + 1
        for name, quantile in takings.TIP_QUANTILES.items():
            first = bisect_left(tips, row[name]) + 1
            last = bisect_right(tips, row[name])
            assert (
                first <= last
                and first - tolerance <= quantile * len(tips) <= last + tolerance
            )


def test_trip_sample_is_representative_of_each_stratum(spark, folder):
    sql = f"SELECT vendorid, run_id, pickup FROM ({load_sql('clean_yellow_trips')})"
    strata = group_by_key(query(folder, sql))
    samples = group_by_key(
        row[:3] for row in stratified_trip_sample(spark, folder).collect()
    )
    assert samples.keys() == strata.keys()
    for key, sample in samples.items():
        stratum = strata[key]
        assert len(sample) == math.ceil(len(stratum) / 100)
        assert Counter(sample) <= Counter(stratum)
        for t in sample:
            cdf_diff = bisect_left(sample, t) / len(sample) - bisect_left(
                stratum, t
            ) / len(stratum)
            assert abs(cdf_diff) <= 3 / math.sqrt(len(sample))


def test_trip_concurrency_spans_midnight_and_excludes_dropoff_time(trips):
    hour = timedelta(hours=1)
    overnight = {"pickup": MONDAY, "dropoff": TUESDAY}
    trips_df = trips(
        overnight,
        overnight,
        {"pickup": TUESDAY - 2 * hour, "dropoff": TUESDAY - hour},
        {"pickup": TUESDAY - hour, "dropoff": TUESDAY + hour},
        {"pickup": MONDAY, "dropoff": TUESDAY + hour},
    )
    expected = [
        (1, MONDAY.date(), 2, MONDAY),
        (1, TUESDAY.date(), 3, TUESDAY - 2 * hour),
    ]
    assert_same_rows(demand.concurrency_peaks(trips_df), expected)


def test_as_of_join_uses_only_reviews_strictly_before_order(frame):
    orders = frame(
        "id long, product_id long, created_at timestamp_ntz",
        [
            (1, 1, MONDAY),
            (2, 1, TUESDAY),
            (3, 1, WEDNESDAY),
            (4, 1, None),
            (5, None, WEDNESDAY),
        ],
    )
    reviews = frame(
        "id long, product_id long, created_at timestamp_ntz, rating int",
        [
            (9, 1, MONDAY, 1),
            (8, 1, MONDAY, 5),
            (1, 1, TUESDAY, None),
            (2, None, MONDAY, 4),
        ],
    )
    expected = [(1, 1, 0, None, None), (2, 1, 2, 3.0, 1), (3, 1, 2, 3.0, 1)]
    expected += [(4, 1, 0, None, None), (5, None, 0, None, None)]
    assert_same_rows(standing_when_ordered(orders, reviews), expected)


def test_profile_distinguishes_large_integers_but_not_signed_zeros(frame):
    rows = [(2**60, 0.0), (2**60 + 1, -0.0), (None, float("nan")), (-1, None)]
    expected = [("a", 4, 1, 0, 1, 3, -1.0, 2.0**60), ("b", 4, 1, 1, 0, 1, 0.0, 0.0)]
    assert_same_rows(profile_numeric_columns(frame("a long, b double", rows)), expected)


@pytest.mark.parametrize(
    ("report", "fragments"),
    [
        (
            trip_marts.vendor_tip_stats,
            [
                "GreaterThanOrEqual(tip_amount,0.0)",
                "struct<vendorid:bigint,tpep_pickup_datetime:timestamp_ntz,tip_amount:double>",
                "partial_sum",
            ],
        ),
        (trip_marts.weekday_peak_hour, ["struct<tpep_pickup_datetime:timestamp_ntz>"]),
        (retail_reports.top_discounted_products, ["TakeOrderedAndProject"]),
        (retail_reports.email_match_count, ["StringContains(email,gmail.com)"]),
        (
            retail_reports.low_rated_category_reviews,
            [
                "EqualTo(category,Doohickey)",
                "LessThanOrEqual(rating,3)",
                "struct<product_id:bigint>",
            ],
        ),
    ],
)
def test_plans_use_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, report, fragments
):
    plan = physical_plan(report(spark, tiny_dir))
    assert [fragment for fragment in fragments if fragment not in plan] == []
