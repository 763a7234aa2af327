"""Compare distributed operators with brute-force results on inputs with hot keys and nulls."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy
import pytest
from pyspark.sql import functions as F

from cabcart.operators import joins
from cabcart.operators.baskets import frequent_pairs
from cabcart.operators.components import find_connected_components
from cabcart.operators.graphs import pagerank, shortest_paths
from cabcart.operators.quantiles import exact_quantiles
from cabcart.operators.ranking import top_counts_with_ties, top_with_ties
from cabcart.operators.repeat import CHUNK_COPIES, expand_chunks, split_into_chunks
from cabcart.operators.running import number_rows, running_totals
from cabcart.operators.sampling import stratified_sample
from cabcart.operators.sessions import merge_sessions, order_sessions
from cabcart.operators.typos import find_single_edit_pairs
from cabcart.workspace import ScratchDir
from tests import brute_force
from tests.comparison import assert_same_rows


@pytest.fixture
def chance():
    return random.Random(1)


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark, "test") as scratch_dir:
        yield scratch_dir


def largest_task_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(frame, no_broadcast, chance, how):
    facts = frame(
        "id int, key int", [(n, chance.choice([1, 1, None, n])) for n in range(600)]
    )
    lookup = frame("key int, name string", [(n, f"name {n}") for n in range(1, 600, 2)])
    unsalted_df = facts.join(lookup, "key", how)
    expected = unsalted_df.select("id", "key", *unsalted_df.columns[2:]).collect()
    assert_same_rows(joins.lookup_join(facts, lookup, "key", how), expected)


@pytest.mark.parametrize("hot_key", [5, None])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, setting, no_broadcast, hot_key
):
    setting("spark.sql.adaptive.enabled", "false")
    join_key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    facts = spark.range(40_000).withColumn("key", join_key)
    joined_df = joins.lookup_join(facts, spark.range(40_000).toDF("key"), "key", "left")
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("wanted_keys", [0, 3, 2000])
def test_filter_by_keys_handles_small_and_large_key_sets(spark, wanted_keys):
    df = spark.range(3000).withColumn("key", F.col("id") % 2500)
    filtered_df = joins.filter_by_keys(df, spark.range(wanted_keys).toDF("key"), "key")
    assert_same_rows(filtered_df, df.filter(F.col("key") < wanted_keys).collect())


def test_filter_by_keys_handles_pre_gregorian_dates(frame):
    dates = frame(
        "day date", zip([date(1, 1, 1), date(1582, 10, 10), date(2025, 3, 9)])
    )
    assert_same_rows(joins.filter_by_keys(dates, dates, "day"), dates.collect())


def test_running_totals_accumulate_across_blocks(frame, chance):
    rows = [
        (chance.choice(["a", "a", None]), time, chance.randint(-5, 9))
        for time in range(300)
    ]
    result = running_totals(
        frame("key string, time int, value int", rows),
        ["key"],
        block=F.floor(F.col("time") / 17),
        order=["time"],
        sums={"so_far": F.col("value")},
        maxima={"highest": F.col("value")},
        group_sums={"total": F.col("value")},
    )
    expected = []
    for key, time, value in rows:
        group = [row for row in rows if row[0] == key]
        prefix = [row[2] for row in group if row[1] <= time]
        expected.append(
            (key, time, value, sum(prefix), max(prefix), sum(row[2] for row in group))
        )
    assert_same_rows(result, expected)


def test_number_rows_spreads_hot_key_across_partitions(spark, setting, no_broadcast):
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(20_000).withColumn("key", F.when(F.col("id") < 3, F.col("id")))
    hot_key_df = number_rows(df, ["key"], unique="id").filter(F.isnull("key"))
    assert sorted(row.row_num for row in hot_key_df.collect()) == list(range(1, 19_998))
    assert largest_task_share(hot_key_df) < 0.2


def test_ranking_operators_preserve_ties(frame):
    rows = [("a", 9), ("a", 9), ("a", 7), ("a", 7), ("a", 1), (None, 2)]
    counts = frame("key string, n int", rows)
    expected = [("a", 9, 1), ("a", 9, 1), ("a", 7, 2), ("a", 7, 2), (None, 2, 1)]
    assert_same_rows(top_with_ties(counts, ["key"], F.desc("n"), "rank", 2), expected)
    assert_same_rows(top_counts_with_ties(counts, ["key"], "n", "rank", 2), expected)


def test_quantiles_are_exact(frame, chance):
    groups = {
        "wide": [chance.gauss(0, 1000) for _ in range(500)],
        "repeats": [chance.choice([0.0, 0.0, 1.5, 1.5001]) for _ in range(101)],
        None: [4.0],
    }
    df = frame(
        "key string, x double", [(key, x) for key in groups for x in groups[key]]
    )
    probabilities = {"low": 0.0, "median": 0.5, "high": 0.99, "top": 1.0}
    expected = [
        (
            key,
            len(values),
            *numpy.quantile(values, list(probabilities.values())).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "x", probabilities, "n"), expected)


def test_chunks_expand_to_requested_copy_count(frame):
    counts = [1, CHUNK_COPIES, CHUNK_COPIES + 1, 3 * CHUNK_COPIES - 1, 17_000_000]
    chunks = split_into_chunks(frame("key int, n int", [(n, n) for n in counts]), "n")
    copies = (
        expand_chunks(chunks, "n").groupBy("key").agg(F.count("*"), F.sum("copy_no"))
    )
    assert_same_rows(copies, [(n, n, n * (n + 1) // 2) for n in counts])


def test_stratified_sample_has_exact_sizes_regardless_of_input_order(frame, chance):
    stratum_sizes = {"large": 5000, "edge": 100, "over": 101, None: 1}
    rows = [(key, n) for key, size in stratum_sizes.items() for n in range(size)]

    def draw_sample(seed):
        chance.shuffle(rows)
        reordered_df = frame("key string, x int", rows)
        return stratified_sample(
            reordered_df, ["key"], 100, seed, identity="x"
        ).collect()

    sample = draw_sample(seed=1)
    assert Counter(row.key for row in set(sample)) == {
        "large": 50,
        "edge": 1,
        "over": 2,
        None: 1,
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(rows))
    assert set(draw_sample(seed=1)) == set(sample) != set(draw_sample(seed=2))


def test_duplicate_rows_are_sampled_individually(spark):
    df = spark.range(90_000).selectExpr("id", "1 AS key", "greatest(id, 30000) AS x")
    sample = [row.x for row in stratified_sample(df, ["key"], 100, 0, "id").collect()]
    assert len(sample) == 900
    assert abs(sample.count(30_000) - 300) < 4 * math.sqrt(900 * 2 / 9)


def test_connected_components_handle_long_chains_and_hot_keys(frame, chance):
    ids = chance.sample(range(-500, 500), 400)
    chain = [(id_, f"a{n // 2}", f"b{(n + 1) // 2}") for n, id_ in enumerate(ids[:150])]
    star = [(id_, "hot", None) for id_ in ids[150:300]]
    rest = [
        (id_, chance.choice([None, f"c{id_ % 70}"]), f"c{id_ % 90}")
        for id_ in ids[300:]
    ]
    records = chain + star + rest
    result = find_connected_components(
        frame("id long, a string, b string", records), [F.col("a"), F.col("b")]
    )
    labels = brute_force.connected_components(records)
    assert_same_rows(
        result, [(id_, label) for id_, label in labels.items() if id_ != label]
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_pagerank_converges_to_fixed_point(frame, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Node 4 has no outgoing edges, node 5 has no incoming edges, and node 3 has a self-loop.
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 1, 2),
        (2, 4, 1),
        (3, 3, 1),
        (3, 1, 1),
        (5, 1, 7),
    ]
    scores = pagerank(frame("source long, target long, weight long", edges))
    assert dict(scores.collect()) == pytest.approx(
        brute_force.pagerank(edges), abs=1e-10
    )


def test_shortest_paths_have_no_hop_limit(frame, chance):
    costs = {(node, node + 1): 1 for node in range(40)} | {(100, 101): 5}
    for _ in range(60):
        costs.setdefault(tuple(chance.sample(range(41), 2)), chance.randint(20, 90))
    edges = [(*endpoints, cost) for endpoints, cost in costs.items()]
    result = shortest_paths(frame("source long, target long, cost long", edges))
    assert_same_rows(result, brute_force.shortest_paths(edges))


def test_finds_all_single_edit_pairs(frame, chance):
    texts = {
        "".join(chance.choices("ab😀é ", k=chance.randint(1, 5))) for _ in range(300)
    }
    long_text = "xy" * 2000
    texts = sorted(
        texts | {long_text, long_text + "z", "z" + long_text[1:], "yx" + long_text[2:]}
    )
    pairs = find_single_edit_pairs(frame("id long, text string", enumerate(texts)))
    expected = [
        pair for pair in combinations(texts, 2) if brute_force.is_one_edit_apart(*pair)
    ]
    assert_same_rows(pairs.select("a.text", "b.text"), expected)


@pytest.mark.parametrize(
    ("min_baskets", "slice_size"), [(3, 256), (3, 5), (2, 5), (1, 7)]
)
def test_pairs_are_counted_exactly_with_oversized_baskets(
    frame, chance, scratch, min_baskets, slice_size
):
    sizes = [60, 55, 40, 30, 9, *(chance.randint(1, 5) for _ in range(150))]
    baskets = [sorted(chance.sample(range(60), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items = frame("basket long, item long", basket_items)
    result = frequent_pairs(basket_items, min_baskets, scratch, slice_size)
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert_same_rows(
        result, [(*pair, n) for pair, n in counts.items() if n >= min_baskets]
    )


def test_full_catalog_baskets_do_not_cause_pair_explosion(spark, scratch):
    """Enumerating every pair in the two full-catalog baskets would produce ten billion rows."""
    items = spark.range(100_000).select(F.col("id").alias("item"))
    basket_ids = F.array(F.lit(-1), F.lit(-2), F.floor(F.col("item") / 2))
    pairs = frequent_pairs(
        items.withColumn("basket", F.explode(basket_ids)), 3, scratch
    )
    assert_same_rows(pairs, [(item, item + 1, 3) for item in range(0, 100_000, 2)])


def test_merged_partial_sessions_match_full_sessionization(frame, chance):
    gap = timedelta(minutes=30)
    start = datetime(2025, 3, 8, 20)
    orders = [(1, start + n * gap, 1.0) for n in range(150)]
    orders += [
        (2, start + timedelta(minutes=10 * chance.randint(0, 400)), 2.0)
        for _ in range(150)
    ]
    orders += [(3, start, 1.0), (3, start + gap + timedelta(microseconds=1), 1.0)]
    chance.shuffle(orders)
    schema = "user_id long, created_at timestamp_ntz, total double"
    halves = [
        order_sessions(frame(schema, half), gap) for half in (orders[::2], orders[1::2])
    ]

    sessions = defaultdict(list)
    for user, time, total in sorted(orders):
        if not sessions[user] or time - sessions[user][-1][2] > gap:
            sessions[user].append([user, time, time, 0, 0.0])
        session = sessions[user][-1]
        session[2:] = time, session[3] + 1, session[4] + total
    assert_same_rows(
        merge_sessions(halves[0].union(halves[1]), gap), sum(sessions.values(), [])
    )
