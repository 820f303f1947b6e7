"""A merge-on-read table that accepts small upserts without rewriting existing data."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import lookup, with_keys, without_keys
from tillhouse.sources.files import Location
from tillhouse.sources.table import Partitioning, Table


@dataclass(frozen=True)
class MergeOnReadTable:
    """A ``base`` table plus a revisions table with one partition per upsert.

    Each key resolves to the rows of the latest revision that contains it. If a ``version`` column
    is set, the highest version takes precedence and the revision only breaks ties, so rows can be
    upserted without reading existing data. Revisions are merged at read time and compacted into
    the base table once ``fold_after`` of them have accumulated.
    """

    base: Table
    key: str
    version: str | None = None
    fold_after: int = 50

    @property
    def spark(self) -> SparkSession:
        return self.base.spark

    @property
    def path(self) -> str:
        return self.base.path

    def read(self) -> DataFrame:
        return self._resolved(self.base.read())

    def read_for_merge(self) -> DataFrame:
        """Like ``read``, but first finish publishing any interrupted compaction."""
        return self._resolved(self.base.read_for_merge())

    def overwrite(self, df: DataFrame) -> None:
        self.base.overwrite(df)
        self._retire_revisions()

    def revise(self, df: DataFrame) -> None:
        """Upsert ``df`` as a new revision. This operation is idempotent."""
        pending = self._pending()
        revision = max(pending, default=self._folded().read_json() or 0) + 1
        self._revisions().replace_partitions(df.withColumn("revision", F.lit(revision)))
        if len(pending) + 1 >= self.fold_after:
            self.compact()

    def compact(self) -> None:
        """Merge the pending revisions into the base table."""
        changes_df = self._revisions().read(self._pending())
        self.base.merge(
            self._winners(self.base.read_for_merge(), changes_df), [self.key]
        )
        self._retire_revisions()

    def _resolved(self, base_df: DataFrame) -> DataFrame:
        if not (pending := self._pending()):
            return base_df
        changes_df = self._revisions().read(pending)
        return without_keys(base_df, changes_df, [self.key]).union(
            self._winners(base_df, changes_df)
        )

    def _winners(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        rank = F.col("revision")
        if self.version:
            existing_df = with_keys(base_df, changes_df, [self.key]).withColumn(
                "revision", F.lit(0)
            )
            changes_df = changes_df.unionByName(existing_df)
            rank = F.struct(self.version, "revision")
        max_rank_df = changes_df.groupBy(self.key).agg(F.max(rank).alias("best"))
        return (
            lookup(changes_df, max_rank_df, self.key)
            .filter(rank == F.col("best"))
            .select(*base_df.columns)
        )

    def _pending(self) -> list[int]:
        last_compacted = self._folded().read_json() or 0
        return [
            revision
            for revision in map(int, self._revisions().partitions())
            if revision > last_compacted
        ]

    def _retire_revisions(self) -> None:
        if pending := self._pending():
            self._folded().write_json(max(pending))
            self._revisions().overwrite(self._revisions().read([]))

    def _revisions(self) -> Table:
        schema = StructType(list(self.base.schema)).add("revision", "long")
        overrides = {"schema": schema, "partitioning": Partitioning("revision")}
        return replace(self.base, path=f"{self.path}.revisions", **overrides)

    def _folded(self) -> Location:
        return Location(self.spark, f"{self.path}.merge/folded.json")
