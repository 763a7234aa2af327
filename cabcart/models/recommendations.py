"""Product recommendations by matrix factorisation of purchase history (implicit-feedback ALS).

A product's score for a user is the fraction of all users who bought it, plus the dot product of the
user and item factors. Every user gets their exact top-k products from the whole catalogue.

The catalogue is written to shared storage as bounded-size shards, highest score bounds first. Each
user is assigned to one task, which reads one shard at a time and skips shards whose upper bound is
below the top-k threshold of all its users. This avoids shuffling user-shard pairs. When the bounds
prune little, compute still approaches O(users * products), but runs in bounded-size tiles.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcart import filesystem
from cabcart.functions import wallclock
from cabcart.functions.numbers import hash_bucket
from cabcart.models import product_search
from cabcart.operators.joins import lookup_join
from cabcart.operators.running import number_rows, running_totals
from cabcart.operators.sizing import num_heavy_tasks
from cabcart.plans.sales import distinct_purchases
from cabcart.sources.tables import empty_frame, read_tables
from cabcart.workspace import ScratchDir, materialize

_RESULT_SCHEMA = "user_id bigint, position int, product_id bigint, score double"
# Items whose score bounds differ by less than this factor may be sharded in any order.
_SCORE_BOUND_STEP = 1.05
_PURCHASES_PER_BLOCK = 2_000_000

cloudpickle.register_pickle_by_value(product_search)


@dataclass(frozen=True)
class RecommenderSettings:
    """Number of recommendations per user, ALS hyperparameters and shard size."""

    count: int = 10
    factors: int = 32
    confidence: float = 5.0
    regularisation: float = 0.3
    iterations: int = 6
    shelf_items: int = 8192
    seed: int = 0


def recommend(
    purchases: DataFrame, settings: RecommenderSettings = RecommenderSettings()
) -> DataFrame:
    """Return each user's top unpurchased products, given the output of ``distinct_purchases``.

    A user with fewer than ``settings.count`` unpurchased products gets all of them.
    """
    with ScratchDir(purchases.sparkSession, "recommender") as scratch:
        purchases = scratch.save(purchases)
        if purchases.isEmpty():
            return empty_frame(
                purchases.sparkSession, StructType.fromDDL(_RESULT_SCHEMA)
            )
        users, items = _fit_latent_factors(purchases, settings, scratch)
        mean_user_norm = users.agg(F.avg(_l2_norm("taste"))).first()[0]
        items = scratch.save(
            _assign_shards(items, mean_user_norm, settings.shelf_items)
        )
        shards = _write_shards(items, f"{scratch.folder}/shelves")

        num_partitions = num_heavy_tasks(users)
        purchases_by_user = purchases.repartition(num_partitions, "basket").groupBy(
            "basket"
        )
        owned_items = purchases_by_user.agg(F.collect_list("item").alias("owned"))
        user_profiles = users.repartition(num_partitions, "basket").join(
            owned_items, "basket"
        )
        search = partial(
            product_search.best_items, shelves=shards, count=settings.count
        )
        return materialize(
            user_profiles.mapInArrow(search, _RESULT_SCHEMA), "recommendations"
        )


def _fit_latent_factors(
    purchases: DataFrame, settings: RecommenderSettings, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the user factors (``taste``) and item factors (``traits``)."""
    # ALS only accepts 32-bit ids, so index both users and items by row number.
    users, items = (
        scratch.save(
            number_rows(scratch.save(purchases.groupBy(key).count()), [], unique=key)
        )
        for key in ("basket", "item")
    )
    interactions = lookup_join(
        purchases, users.selectExpr("basket", "row_num AS user_no"), "basket"
    )
    item_index = items.selectExpr("item", "row_num AS item_no")
    interactions = lookup_join(interactions, item_index, "item", skewed_like=purchases)
    model = ALS(
        userCol="user_no",
        itemCol="item_no",
        implicitPrefs=True,
        rank=settings.factors,
        alpha=settings.confidence,
        regParam=settings.regularisation,
        maxIter=settings.iterations,
        seed=settings.seed,
        numUserBlocks=num_heavy_tasks(purchases),
        numItemBlocks=_num_item_blocks(purchases),
    )
    model = model.fit(interactions.withColumn("rating", F.lit(1.0)))

    num_users = users.count()
    users = users.join(model.userFactors, F.col("row_num") == F.col("id")).selectExpr(
        "basket", "features AS taste"
    )
    items = items.join(model.itemFactors, F.col("row_num") == F.col("id")).selectExpr(
        "item", f"count / {num_users} AS popularity", "features AS traits"
    )
    return scratch.save(users), scratch.save(items)


def _num_item_blocks(purchases: DataFrame) -> int:
    """Return the number of ALS item blocks, with at least one per core.

    Keep it low, since a user's factors are shuffled to every block containing an item they bought.
    """
    num_cores = purchases.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, purchases.count() // _PURCHASES_PER_BLOCK)


def _assign_shards(
    items: DataFrame, mean_user_norm: float, shard_size: int
) -> DataFrame:
    """Add a rank (``place``) and shard id (``shelf``) by score upper bound for an average user."""
    score_bound = F.col("popularity") + mean_user_norm * F.col("length")
    ranked = running_totals(
        items.withColumn("length", _l2_norm("traits")),
        [],
        block=F.struct(
            -F.floor(F.log(_SCORE_BOUND_STEP, score_bound)), hash_bucket(64, "item")
        ),
        order=["item"],
        sums={"place": F.lit(1)},
    )
    return ranked.withColumn("shelf", F.expr(f"int((place - 1) DIV {shard_size})"))


def _write_shards(items: DataFrame, path: str) -> list[product_search.ItemShard]:
    """Write each shard to its own partition directory and return the shards in order."""
    path = filesystem.qualify_path(items.sparkSession, path)
    sorted_items = items.repartition("shelf").sortWithinPartitions("shelf", "place")
    sorted_items.write.partitionBy("shelf").parquet(path)
    shard_stats = items.groupBy("shelf").agg(F.max("popularity"), F.max("length"))
    return [
        product_search.ItemShard(f"{path}/shelf={shard_id}", max_popularity, max_norm)
        for shard_id, max_popularity, max_norm in sorted(shard_stats.collect())
    ]


def _l2_norm(vector_col: str) -> Column:
    return F.sqrt(F.aggregate(vector_col, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 1, 1),
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Recommend new products (ten by default) to each known user from orders before ``cutoff``."""
    orders, products, users = read_tables(
        spark, data_dir, "shop_orders", "products", "shop_users"
    )
    history = orders.filter(F.col("created_at") < wallclock.timestamp_literal(cutoff))
    known_users = users.selectExpr("id AS basket")
    buyers = history.selectExpr("user_id AS basket")
    purchases = lookup_join(
        distinct_purchases(history, products),
        known_users,
        "basket",
        "semi",
        skewed_like=buyers,
    )
    return recommend(purchases, settings)
