"""The four layers of the lake and their tables.

stage   the latest fetch of every feed, and the source's control totals
bronze  the raw history of every feed
silver  typed transactions, current and historic dimensions, visits
gold    reports, models and data quality findings
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.dates import month_start, to_utc_date
from tillhouse.sources import schemas
from tillhouse.sources.files import Location
from tillhouse.sources.shapes import merge_schemas
from tillhouse.sources.table import BY_DAY, Partitioning, Table

LAYERS = ("stage", "bronze", "silver", "gold")
CONTROL_TOTALS = "control_totals"


@dataclass(frozen=True)
class Feed:
    """A table delivered by the source system.

    A dimension feed is merged on its ``version_key``. A fact feed has none and is overwritten
    by daily partition; its ``row_id`` identifies the stored rows that a correction applies to.
    """

    schema: StructType
    partitioning: Partitioning | None = None
    version_key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    row_id: tuple[str, ...] = ()


_BY_VERSION_MONTH = Partitioning(
    "updated_month", lambda: month_start(to_utc_date("updated_at"))
)

FEEDS = {
    "transaction_log": Feed(schemas.TRANSACTIONS, BY_DAY, row_id=("order_id",)),
    "clickstream": Feed(
        schemas.CLICKSTREAM,
        BY_DAY,
        optional=("referrer", "consent"),
        row_id=schemas.HIT_KEY,
    ),
    "users": Feed(schemas.USERS, _BY_VERSION_MONTH, schemas.USER_VERSION_KEY),
    "products": Feed(schemas.PRODUCTS, version_key=schemas.PRODUCT_VERSION_KEY),
}


def get_feed(name: str) -> Feed:
    if name not in FEEDS:
        raise ValueError(f"Unknown table {name!r}; choose from {', '.join(FEEDS)}")
    return FEEDS[name]


@dataclass(frozen=True)
class Lake:
    """The root paths of the four layers, on any file system that Spark supports.

    ``delivered_at`` maps staged tables that the source delivers outside ``stage_root`` to
    their paths. These external tables are read-only.
    """

    spark: SparkSession
    stage_root: str
    bronze_root: str
    silver_root: str
    gold_root: str
    file_format: str = "parquet"
    delivered_at: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> Lake:
        """Return a lake whose four layers are subfolders of ``root``."""
        return cls(spark, *(f"{root}/{layer}" for layer in LAYERS), file_format)

    def feed(self, name: str) -> Feed:
        """Return a feed definition, including any additional columns declared for this lake."""
        feed = get_feed(name)
        if not (schema_json := self.schema_note(f"{name}/declared").read_json()):
            return feed
        declared_schema = StructType.fromJson(schema_json)
        optional_cols = *feed.optional, *(
            set(declared_schema.names) - set(feed.schema.names)
        )
        return replace(
            feed,
            schema=merge_schemas([feed.schema, declared_schema]),
            optional=optional_cols,
        )

    def declare_columns(self, name: str, columns_ddl: str) -> None:
        """Have loads keep further columns, such as ``browser string``; old rows have nulls."""
        schema = merge_schemas(
            [self.feed(name).schema, StructType.fromDDL(columns_ddl)]
        )
        self.schema_note(f"{name}/declared").write_json(schema.jsonValue())

    def stage(self, name: str, fetch: str | None = None) -> Table:
        """Return a feed's staging table, or the subfolder for a single fetch.

        The data may be partitioned by day, or stored in arbitrary folders of files that contain
        all columns.
        """
        feed = self.feed(name)
        return self._staged(
            f"{name}/{fetch}" if fetch else name, feed.schema, feed.optional
        )

    def delivery(self, path: str) -> Table:
        """Return a table over day-partitioned or nested files, declaring only ``utc_date``."""
        is_partitioned = Location(self.spark, path).holds(f"{BY_DAY.name}=*")
        layout = {"partitioning": BY_DAY} if is_partitioned else {"nested": True}
        return self._table(
            path, schemas.schema(utc_date=schemas.DATE), read_only=True, **layout
        )

    def control_totals(self) -> Table:
        return self._staged(CONTROL_TOTALS, schemas.CONTROL_TOTALS)

    def bronze(self, name: str) -> Table:
        feed = self.feed(name)
        return self._table(
            f"{self.bronze_root}/{name}",
            feed.schema,
            partitioning=feed.partitioning,
            optional=feed.optional,
        )

    def silver(self, name: str, schema: StructType, **layout) -> Table:
        return self._table(f"{self.silver_root}/{name}", schema, **layout)

    def silver_transactions(self) -> Table:
        return self.silver(
            "transactions",
            schemas.SILVER_TRANSACTIONS,
            partitioning=BY_DAY,
            sort_by=("order_id",),
        )

    def gold(self, name: str, schema: StructType, **layout) -> Table:
        return self._table(f"{self.gold_root}/{name}", schema, **layout)

    def quarantine(self, name: str, schema: StructType, **layout) -> Table:
        """Return the table of rows that a job quarantined for manual review."""
        return self._table(f"{self.bronze_root}/quarantine/{name}", schema, **layout)

    def store_findings(
        self, report: str, table_name: str, run_date: date, findings: DataFrame
    ) -> DataFrame:
        """Store one run's findings and read them back."""
        return publish(
            self.findings_table(report, table_name, run_date, findings.schema), findings
        )

    def findings_table(
        self, report: str, table_name: str, run_date: date, schema: StructType
    ) -> Table:
        return self.gold(
            f"quality/{report}/table_name={table_name}/run_date={run_date}", schema
        )

    def findings(self, report: str, schema: StructType) -> DataFrame:
        """Read a report's findings for all tables and runs."""
        partition_schema = schemas.schema(
            table_name=schemas.STRING, run_date=schemas.DATE
        )
        return self.gold(
            f"quality/{report}", StructType([*partition_schema, *schema])
        ).read()

    def progress_note(self, job: str) -> Location:
        """Return the state file in which a resumable job records its progress."""
        return Location(self.spark, f"{self.bronze_root}/_progress/{job}.json")

    def schema_note(self, name: str) -> Location:
        """Return the file that stores a feed's declared schema or a load's observed schema."""
        return Location(self.spark, f"{self.bronze_root}/_schemas/{name}.json")

    def stream_checkpoint(self, job: str) -> str:
        """Return a stream's checkpoint path, kept in the lake alongside the tables it writes."""
        return f"{self.silver_root}/streams/{job}/checkpoint"

    def stream_ledger(self, job: str, schema: StructType, **layout) -> Table:
        """Return the state table that tracks what a stream has already processed."""
        return self.silver(f"streams/{job}/ledger", schema, **layout)

    def model_path(self, name: str) -> str:
        return f"{self.gold_root}/models/{name}"

    def _staged(
        self, name: str, schema: StructType, optional_cols: tuple[str, ...] = ()
    ) -> Table:
        table = self.delivery(self.delivered_at.get(name, f"{self.stage_root}/{name}"))
        return replace(
            table,
            schema=schema,
            optional=optional_cols,
            read_only=name in self.delivered_at,
        )

    def _table(self, path: str, schema: StructType, **layout) -> Table:
        return Table(self.spark, path, schema, file_format=self.file_format, **layout)


def publish(table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite a table and read it back."""
    table.overwrite(rows)
    return table.read()
