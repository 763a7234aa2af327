"""Find all pairs of strings at edit distance 1 without a pairwise comparison.

Two distinct strings differ by one substitution iff deleting the same position from both makes them
equal, and by one insertion iff deleting a character from one yields the other. Candidate pairs
therefore come from two equi-joins on deletion hashes, with almost no false positives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcart.operators.sizing import spread
from cabcart.workspace import materialize


def find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Pair rows whose ``text`` differs by one inserted, deleted or substituted code point.

    ``id`` and ``text`` must each be unique, and ``text`` must be non-empty. Each pair is returned
    as structs ``a`` and ``b``, with the lexicographically smaller text in ``a``.
    """
    deletions = materialize(_deletion_hashes(texts), "deletions")
    left = deletions.alias("one")
    right = deletions.alias("other")
    substitutions = left.join(right, ["position", "rest"]).filter(
        F.col("one.id") < F.col("other.id")
    )
    insertions = left.join(
        right.filter(F.col("position") == 0), F.col("one.rest") == F.col("other.whole")
    )
    id_cols = (F.col("one.id").alias("one_id"), F.col("other.id").alias("other_id"))
    candidates = substitutions.select(*id_cols).union(
        insertions.select(*id_cols).distinct()
    )

    records = texts.select("id", F.struct(*texts.columns))
    is_ordered = F.col("one.text") < F.col("other.text")
    return (
        candidates.join(records.toDF("one_id", "one"), "one_id")
        .join(records.toDF("other_id", "other"), "other_id")
        .filter(F.levenshtein("one.text", "other.text", 1) == 1)
        .select(
            F.when(is_ordered, F.col("one")).otherwise(F.col("other")).alias("a"),
            F.when(is_ordered, F.col("other")).otherwise(F.col("one")).alias("b"),
        )
    )


def _deletion_hashes(texts: DataFrame) -> DataFrame:
    """Hash each text in full (``whole``) and with each position deleted (``rest``).

    A text's hash is the XOR of its (position, character) hashes. Prefix XORs then give all
    deletion hashes in time linear in the text length; rehashing each variant would be quadratic.
    """
    characters = spread(texts, "id").select(
        "id", F.posexplode(F.split("text", "")).alias("position", "character")
    )
    xor_hash = F.bit_xor(F.xxhash64("position", "character"))
    shifted_hash = F.bit_xor(F.xxhash64(F.col("position") - 1, "character"))

    text_window = Window.partitionBy("id").orderBy("position")
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_hash = xor_hash.over(running_window).bitwiseXOR(
        F.xxhash64("position", "character")
    )
    suffix_hash = shifted_hash.over(full_window).bitwiseXOR(
        shifted_hash.over(running_window)
    )
    return characters.select(
        "id",
        "position",
        prefix_hash.bitwiseXOR(suffix_hash).alias("rest"),
        xor_hash.over(full_window).alias("whole"),
    )
