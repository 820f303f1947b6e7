"""A bronze table with schema evolution that keeps every source column, declared or not."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.functions.keys import named
from tillhouse.functions.numbers import total
from tillhouse.quality.drift import detect_schema_drift, columns_of
from tillhouse.sources.files import Location
from tillhouse.sources.lake import Lake
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.schemas import DATE, INT, STRING, schema
from tillhouse.sources.shapes import merge_schemas
from tillhouse.sources.table import BY_DAY, MissingColumnsError, Table

_BASE_SCHEMA = schema(utc_date=DATE)
_LAST_LOADS_SCHEMA = schema(utc_date=DATE, load_number=INT, columns=ArrayType(STRING))


@dataclass(frozen=True)
class EvolvingBronzeTable:
    """The table ``bronze/<name>``, whose schema is merged from the schemas of all its loads.

    Existing partitions are never rewritten for a new column or a wider type: Spark fills missing
    columns with nulls and widens numeric types on read.
    """

    lake: Lake
    name: str

    def table(self, extra_schema: StructType = _BASE_SCHEMA) -> Table:
        load_schemas = (StructType.fromJson(load["schema"]) for load in self._loads())
        merged_schema = merge_schemas([_BASE_SCHEMA, *load_schemas, extra_schema])
        path = f"{self.lake.bronze_root}/{self.name}"
        return Table(
            self.lake.spark,
            path,
            merged_schema,
            BY_DAY,
            file_format=self.lake.file_format,
        )

    def load(self, source: Table, number: int) -> DataFrame:
        """Overwrite the partitions in ``source`` and return schema drift since the previous load.

        Loads are numbered from 1. The latest load can be retried, and must be if it was interrupted.
        A type that can't be merged without data loss fails the load before anything is written.
        """
        loads = self._loads()
        schema_groups = source.shapes()
        if number < 1 or number not in (len(loads), len(loads) + 1):
            raise ValueError(f"Load {number} can't follow load {len(loads)}")
        if undated_groups := [
            group for group in schema_groups if "utc_date" not in group.schema.names
        ]:
            raise MissingColumnsError(
                f"{undated_groups[0].files[0]} lacks the column utc_date"
            )
        earlier_loads = loads[: number - 1]
        prior_attempts = loads[number - 1 :]
        attempt_schemas = [
            StructType.fromJson(load["schema"]) for load in prior_attempts
        ]
        load_schema = merge_schemas(
            [_BASE_SCHEMA, *attempt_schemas, *(group.schema for group in schema_groups)]
        )
        table = self.table(load_schema)

        incoming_df = (
            source.read_as_delivered(schema_groups) if schema_groups else table.read([])
        )
        days = {
            *table.partitions_of(incoming_df),
            *(day for load in prior_attempts for day in load["days"]),
        }
        log_entry = dict(
            schema=load_schema.jsonValue(),
            columns=columns_of(schema_groups),
            days=sorted(days),
        )
        # Record the schema before writing data so readers never see a file wider than the table.
        self._log().write_json([*earlier_loads, log_entry])
        table.replace_partitions(incoming_df.to(table.schema))

        previous_columns = earlier_loads[-1]["columns"] if earlier_loads else {}
        drift_df = detect_schema_drift(
            self.lake.spark, previous_columns, log_entry["columns"]
        )
        report_path = (
            f"quality/load_columns/table_name={self.name}/load_number={number}"
        )
        self.lake.gold(report_path, drift_df.schema).overwrite(drift_df)
        return drift_df

    def coverage(self) -> DataFrame:
        """Per day and column, return the latest load, whether it had the column, and value counts."""
        df = self.table().read()
        fields = [field for field in df.schema if field.name != "utc_date"]
        string_values = F.array(*map(_to_canonical_string, fields)).cast(
            "array<string>"
        )
        last_loads = {
            day: (day, number, list(load["columns"]))
            for number, load in enumerate(self._loads(), start=1)
            for day in load["days"]
        }

        def lookup_by_position(values: list[str]) -> Column:
            return F.lit(values).cast("array<string>")[F.col("place")]

        column_name = lookup_by_position([field.name for field in fields])
        return (
            df.select("utc_date", F.posexplode(string_values).alias("place", "value"))
            .groupBy("utc_date", "place", "value")
            .count()
            .groupBy("utc_date", "place")
            .agg(
                F.sum("count").alias("row_count"),
                total("count", F.col("value").isNotNull()).alias("filled_rows"),
                F.count("value").alias("distinct_values"),
            )
            .join(
                create_literal_df(
                    self.lake.spark, last_loads.values(), _LAST_LOADS_SCHEMA
                ),
                "utc_date",
            )
            .select(
                "utc_date",
                column_name.alias("column_name"),
                lookup_by_position(
                    [field.dataType.simpleString() for field in fields]
                ).alias("data_type"),
                "load_number",
                F.array_contains("columns", column_name).alias("delivered"),
                "row_count",
                "filled_rows",
                "distinct_values",
            )
        )

    def _loads(self) -> list[dict]:
        return self._log().read_json() or []

    def _log(self) -> Location:
        return self.lake.schema_note(f"{self.name}/loads")


def _to_canonical_string(field: StructField) -> Column:
    """Cast a column to strings that match only for equal values in any time zone, keeping nulls."""
    value = named(field.name)
    match field.dataType:
        case TimestampType():
            value = F.unix_micros(value)
        case FloatType() | DoubleType():
            value = F.when(value == 0, 0.0).otherwise(value)
        case ArrayType() | MapType() | StructType():
            value = F.to_json(
                value, {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
            )
    return value.cast("string")
