"""A versioned merge-on-read table with one row per key, whose write cost scales with the changes.

Changes are appended as deltas alongside the base rows and merged at read time. Compaction merges
them into the base by joining on the changed keys, but only once they reach a size threshold
relative to the base.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcart.sinks.versioned import Markers, VersionedTable

_SETTLED, _CHANGED = "settled", "changed"
_MOST_CHANGE_FOLDERS = 32
_COMPACTION_THRESHOLD = 0.2


class KeyedTable(VersionedTable):
    """A table that keeps the highest-``precedence`` row per key, breaking ties by latest version.

    Keys must not be null. The key and precedence columns are stored in the table metadata, so
    readers can omit them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by="layer")
        self.key = self.sort_by = self.marks.get("key", list(key))
        self.precedence = self.marks.get("precedence", list(precedence))

    def current(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` may filter on key columns before the merge."""
        base_df, delta_df = (
            key_filter(self.read([layer])) for layer in (_SETTLED, _CHANGED)
        )
        return self._resolved(base_df, delta_df).drop("version", "is_removed", "layer")

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        marks: Markers | None = None,
    ) -> None:
        """Upsert ``rows`` and delete ``removed`` in one atomic commit.

        A key present in both is kept.
        """
        changes = rows.withColumn("is_removed", F.lit(False))
        if removed is not None:
            changes = changes.unionByName(removed.withColumn("is_removed", F.lit(True)))
        layer = _CHANGED if self.exists else _SETTLED
        changes = changes.withColumns(
            {"version": F.lit(self.version + 1), "layer": F.lit(layer)}
        )
        key_metadata = {"key": self.key, "precedence": self.precedence}
        self.append(self._winners(changes), {**(marks or {}), **key_metadata})
        if len(self.content.only([_CHANGED]).folders) > _MOST_CHANGE_FOLDERS:
            self.compact()

    def compact(self) -> None:
        """Compact the deltas into one folder, or into the base if they reach the threshold."""
        base_df = self.read([_SETTLED])
        delta_df = self.read([_CHANGED])
        if delta_df.count() < _COMPACTION_THRESHOLD * base_df.count():
            self.commit(self.stage(self._winners(delta_df)), replacing=[_CHANGED])
        else:
            self.overwrite(
                self._resolved(base_df, delta_df).withColumn("layer", F.lit(_SETTLED))
            )

    def _winners(self, row_versions: DataFrame) -> DataFrame:
        top_row = F.max_by(F.struct(*row_versions.columns), self._rank())
        return row_versions.groupBy(*self.key).agg(top_row.alias("row")).select("row.*")

    def _resolved(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge the deltas into the base rows and drop deleted keys.

        The base is always the left side of a join, so it is not shuffled when the deltas are small.
        """
        updates = self._winners(delta_df)
        update_ranks = updates.select(*self.key, self._rank().alias("challenge"))
        keep_base_row = F.col("challenge").isNull() | (
            F.col("challenge") < self._rank()
        )
        if self.precedence:
            stale_updates = base_df.join(update_ranks, self.key).filter(keep_base_row)
            updates = updates.join(stale_updates.select(*self.key), self.key, "anti")
        unchanged = base_df.join(update_ranks, self.key, "left").filter(keep_base_row)
        return (
            unchanged.select(*base_df.columns)
            .unionByName(updates)
            .filter(~F.col("is_removed"))
        )

    def _rank(self) -> Column:
        # Inside a struct, a null precedence sorts first instead of being skipped.
        return F.struct(
            *self.precedence, "version", (~F.col("is_removed")).alias("stays")
        )
