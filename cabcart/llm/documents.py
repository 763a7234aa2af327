"""Helpers for corpus inputs: any DataFrame with ``doc_id`` and ``text`` columns.

Other columns are never read, so their names cannot collide with an operator's internal columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcart.functions.text import quote_name
from cabcart.llm.bloom import bloom_prefilter
from cabcart.llm.tasks import repartition_small_input


def select_texts(documents: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, repartitioning small inputs."""
    doc_id = F.col("doc_id").cast("bigint")
    text = F.col("text").cast("string")
    return repartition_small_input(
        documents.select(doc_id.alias("doc_id"), text.alias("text"))
    )


def distinct_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, keeping one row per id as in ``deduplicate_by_key``."""
    return select_texts(deduplicate_by_key(documents.select("doc_id", "text")))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Deduplicate on ``key``, for operators whose output references rows by that key.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``order_by`` value
    is kept. Full rows are shuffled only if a key-only check finds duplicates.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    duplicate_keys = non_null_df.groupBy(key).count().filter(F.col("count") > 1)
    if not duplicate_keys.count():
        return non_null_df
    row = F.max_by(F.struct(*map(quote_name, df.columns)), F.struct(order_by))
    return non_null_df.groupBy(key).agg(row.alias("row")).select("row.*")


def join_subset(
    documents: DataFrame, subset_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner, left or anti join on ``doc_id`` with a materialised table covering a subset of ids.

    A Bloom prefilter keeps nearly all non-matching documents out of the shuffle.
    """
    might_match = bloom_prefilter(subset_df, "doc_id")
    joined = documents.filter(might_match).join(subset_df, "doc_id", how)
    if how == "inner":
        return joined
    return joined.unionByName(documents.filter(~might_match), allowMissingColumns=True)


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded_df``, preserving all columns."""
    remaining_df = join_subset(documents, excluded_df.select("doc_id"), "anti")
    return remaining_df.select(*map(quote_name, documents.columns))
