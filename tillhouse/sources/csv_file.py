"""Read and write reports as single CSV files for consumers outside the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.files import Location
from tillhouse.sources.scratch import create_scratch_folder

_CSV_OPTIONS = {"header": True, "nullValue": "null"}


def write_csv_file(report: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a single sorted CSV file with a header, overwriting any existing file.

    The write runs in one task, so use it only for reports of bounded size, such as a row per month.
    """
    spark = report.sparkSession
    temp_dir = f"{create_scratch_folder(spark).path}/csv"
    report.repartition(1).sortWithinPartitions(*order_by).write.csv(
        temp_dir, **_CSV_OPTIONS
    )
    (part_file,) = Location(spark, temp_dir).names("part-*")
    Location(spark, path).copy_from(Location(spark, f"{temp_dir}/{part_file}"))


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.csv(
        path, schema, mode="FAILFAST", enforceSchema=False, **_CSV_OPTIONS
    )
