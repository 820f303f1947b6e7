"""Read and import extracts: each feed's history and latest fetch, stored as ``<name>.parquet``.

Extracts bootstrap a lake and are the input to the built-in queries. The root of a Parquet lake
can be used in place of an extracts folder: it is read-only, and bronze provides the history.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.sources import schemas
from tillhouse.sources.files import Location
from tillhouse.sources.lake import CONTROL_TOTALS, FEEDS, Lake
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table import Table

STAGE_SUFFIX = "_stage"

EXTRACT_SCHEMAS = {
    "clickstream": schemas.CLICKSTREAM_V1,
    "clickstream_stage": schemas.CLICKSTREAM_V2,
    "transaction_log": schemas.TRANSACTIONS,
    "transaction_log_stage": schemas.TRANSACTIONS,
    "users": schemas.USERS,
    "users_stage": schemas.USERS,
    "products": schemas.PRODUCTS,
    "products_stage": schemas.PRODUCTS,
    CONTROL_TOTALS: schemas.CONTROL_TOTALS,
}

# Run dates that the built-in queries use to load the history and the latest fetch. They are
# fixed so that results do not depend on the current date.
HISTORY_RUN_DATE = date(2023, 3, 15)
RUN_DATE = date(2023, 4, 16)


def get_extract_table(spark: SparkSession, folder: str, name: str) -> Table:
    path = f"{folder}/{name}.parquet"
    if Location(spark, path).exists():
        return Table(spark, path, EXTRACT_SCHEMAS[name], read_only=True)
    lake_table = _get_target_table(Lake.under(spark, folder), name)
    if not Location(spark, lake_table.path).exists():
        raise FileNotFoundError(f"There is no table at {path} or {lake_table.path}")
    return replace(lake_table, read_only=True)


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract with its declared schema, failing on missing columns and dropping extras."""
    return get_extract_table(spark, folder, name).read_checked()


def read_extracts(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, (partial(read_extract, spark, folder, name) for name in names)
    )


def import_extracts(
    lake: Lake, folder: str, names: Iterable[str] = EXTRACT_SCHEMAS
) -> None:
    """Copy extracts into a lake unchanged: history to bronze, the rest to the stage layer."""
    names = list(names)
    if existing := [name for name in names if _get_target_table(lake, name).exists()]:
        raise FileExistsError(f"The lake already holds {', '.join(existing)}")
    run_concurrently(
        lake.spark, (partial(_import_extract, lake, folder, name) for name in names)
    )


def create_scratch_lake(spark: SparkSession, folder: str = "", *names: str) -> Lake:
    """Create a lake in scratch space, populated with any named extracts from ``folder``.

    History extracts are copied to bronze. Stage extracts are read in place.
    """
    external_paths = {
        name.removesuffix(STAGE_SUFFIX): get_extract_table(spark, folder, name).path
        for name in names
        if name not in FEEDS
    }
    lake = replace(
        Lake.under(spark, create_scratch_folder(spark).path),
        delivered_at=external_paths,
    )
    import_extracts(lake, folder, (name for name in names if name in FEEDS))
    return lake


def _import_extract(lake: Lake, folder: str, name: str) -> None:
    df = read_extract(lake.spark, folder, name)
    replace(_get_target_table(lake, name), schema=df.schema).overwrite(df)


def _get_target_table(lake: Lake, name: str) -> Table:
    if name == CONTROL_TOTALS:
        return lake.control_totals()
    return (
        lake.bronze(name)
        if name in FEEDS
        else lake.stage(name.removesuffix(STAGE_SUFFIX))
    )
