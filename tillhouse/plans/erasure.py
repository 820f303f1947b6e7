"""Erase closed accounts from all bronze and silver tables while preserving activity counts.

Tables are discovered by listing both layers, and are rewritten with the merged schema of their
files. In account tables (those with ``user_id`` and ``account_status``), closed accounts' rows are
deleted. In any other table with an ``email`` column, their emails are pseudonymized. Orders and
hits are never deleted, even if they include account columns.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.unions import union_with_label
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Location
from tillhouse.sources.lake import Lake
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.schemas import BIGINT, HIT_KEY, schema
from tillhouse.sources.scratch import short_lived
from tillhouse.sources.table import Partitioning, Table

log = logging.getLogger(__name__)

_USERS_TABLE = "bronze_users"
_ACCOUNT_COLUMNS = {"user_id", "account_status"}
_ACTIVITY_COLUMNS = {"order_id", *HIT_KEY}
_ERASURE_COUNTS_SCHEMA = schema(changed_rows=BIGINT, deleted_rows=BIGINT)


def erase_closed_accounts(lake: Lake, run_date: date) -> DataFrame:
    """Erase accounts whose latest version is closed, and return affected row counts per table.

    Only affected partitions are rewritten. Bronze users is processed last because it determines
    what to erase, which makes the operation resumable and idempotent.
    """
    users_df = lake.bronze("users").read_for_merge()
    tables = _find_pii_tables(lake)
    with short_lived(lake.spark) as persist:
        closed_df = persist(get_closed_accounts(users_df))
        pseudonyms_df = persist(build_email_pseudonyms(users_df, closed_df))
        affected_by_table = _find_affected_partitions(tables, closed_df, pseudonyms_df)

        def erase(name: str) -> None:
            _erase_from_table(
                lake,
                run_date,
                closed_df,
                pseudonyms_df,
                name,
                tables[name],
                affected_by_table[name],
            )

        run_concurrently(
            lake.spark,
            (partial(erase, name) for name in tables if name != _USERS_TABLE),
        )
        if _USERS_TABLE in tables:
            erase(_USERS_TABLE)
    return lake.findings("erasure", _ERASURE_COUNTS_SCHEMA).filter(
        F.col("run_date") == run_date
    )


def get_closed_accounts(users_df: DataFrame) -> DataFrame:
    latest_status = F.max_by("account_status", "updated_at").alias("status")
    return (
        users_df.groupBy("user_id")
        .agg(latest_status)
        .filter(F.col("status") == "closed")
        .drop("status")
    )


def build_email_pseudonyms(users_df: DataFrame, closed_df: DataFrame) -> DataFrame:
    """Map emails only ever used by closed accounts to pseudonyms based on their lowest user ID."""
    flagged_df = lookup(
        users_df, closed_df.withColumn("closed", F.lit(True)), "user_id"
    )
    return (
        flagged_df.groupBy(normalize_email(F.col("email")).alias("plain"))
        .agg(
            F.min("user_id").alias("least"),
            F.every(F.isnotnull("closed")).alias("erased"),
        )
        .filter(F.col("erased") & (F.col("plain") != ""))
        .select("plain", F.concat(F.lit("erased-"), "least").alias("pseudonym"))
    )


def normalize_email(email: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    return F.translate(F.trim(email), ascii_uppercase, ascii_lowercase)


def _iter_stored_tables(lake: Lake) -> Iterator[tuple[str, Table]]:
    silver = lake.silver_transactions()
    roots = {
        "bronze": lake.bronze_root,
        "quarantine": f"{lake.bronze_root}/quarantine",
        "silver": lake.silver_root,
    }
    for layer, root in roots.items():
        for name in Location(lake.spark, root).names("[!_.]*"):
            if name in ("quarantine", "streams") or name.endswith(".merge"):
                continue
            path = f"{root}/{name}"
            partition_dirs = Location(lake.spark, path).names("*=*")
            layout = {
                "partitioning": (
                    Partitioning(partition_dirs[0].partition("=")[0])
                    if partition_dirs
                    else None
                ),
                "sort_by": silver.sort_by if path == silver.path else (),
            }
            yield f"{layer}_{name}", replace(
                silver, path=path, schema=schema(), **layout
            )


def _find_pii_tables(lake: Lake) -> dict[str, Table]:
    """Return account tables and tables with an email column, each with its merged file schema."""

    def resolve_schema(name: str, table: Table) -> tuple[str, Table]:
        table.publish_pending()
        return name, replace(table, schema=table.file_schema())

    tables = run_concurrently(
        lake.spark,
        (partial(resolve_schema, *entry) for entry in _iter_stored_tables(lake)),
    )
    return {
        name: table
        for name, table in tables
        if _is_account_table(table) or "email" in table.schema.names
    }


def _is_account_table(table: Table) -> bool:
    columns = set(table.schema.names)
    return _ACCOUNT_COLUMNS <= columns and not _ACTIVITY_COLUMNS & columns


def _join_on_email(df: DataFrame, pseudonyms_df: DataFrame, how: str) -> DataFrame:
    return df.join(
        pseudonyms_df, normalize_email(df["email"]) == pseudonyms_df["plain"], how
    )


def _find_affected_partitions(
    tables: Mapping[str, Table], closed_df: DataFrame, pseudonyms_df: DataFrame
) -> dict[str, list[Row]]:
    """List each table's affected partitions, with ``rows`` to erase and an ``emptied`` flag.

    All tables are scanned in one query so that the accounts and pseudonyms are read only once.
    """

    def flag_rows_to_erase(table: Table) -> DataFrame:
        partition = table.partitioning.value() if table.partitioning else F.lit("")
        if _is_account_table(table):
            df = table.read().select(partition.alias("partition"), "user_id")
            df = df.join(closed_df.withColumn("closed", F.lit(True)), "user_id", "left")
            is_erased = is_deleted = F.isnotnull("closed")
        else:
            df = table.read().select(partition.alias("partition"), "email")
            df = _join_on_email(df, pseudonyms_df, "left_semi")
            is_erased, is_deleted = F.lit(True), F.lit(False)
        return df.select(
            F.col("partition").cast("string"),
            is_erased.alias("erased"),
            is_deleted.alias("deleted"),
        )

    affected_by_table = {name: [] for name in tables}
    if tables:
        flagged_df = union_with_label(
            "table", {name: flag_rows_to_erase(table) for name, table in tables.items()}
        )
        counts_df = flagged_df.groupBy("table", "partition").agg(
            F.count_if("erased").alias("rows"), F.every("deleted").alias("emptied")
        )
        for stats in counts_df.filter(F.col("rows") > 0).collect():
            affected_by_table[stats.table].append(stats)
    return affected_by_table


def _erase_from_table(
    lake: Lake,
    run_date: date,
    closed_df: DataFrame,
    pseudonyms_df: DataFrame,
    table_name: str,
    table: Table,
    affected_partitions: Sequence[Row],
) -> None:
    should_delete = _is_account_table(table)
    if (
        affected_partitions
        or not lake.findings_table(
            "erasure", table_name, run_date, _ERASURE_COUNTS_SCHEMA
        ).exists()
    ):
        row_count = sum(stats.rows for stats in affected_partitions)
        counts_df = create_literal_df(
            lake.spark,
            [(0, row_count) if should_delete else (row_count, 0)],
            _ERASURE_COUNTS_SCHEMA,
        )
        lake.store_findings("erasure", table_name, run_date, counts_df)

    if affected_partitions:
        partitions = (
            [stats.partition for stats in affected_partitions]
            if table.partitioning
            else None
        )
        existing_df = table.read(partitions)
        if should_delete:
            emptied_partitions = (
                [stats.partition for stats in affected_partitions if stats.emptied]
                if partitions
                else ()
            )
            table.rewrite(
                existing_df.join(closed_df, "user_id", "left_anti"),
                may_empty=emptied_partitions,
            )
        else:
            email = F.coalesce(pseudonyms_df["pseudonym"], existing_df["email"])
            row = F.struct(existing_df["*"]).withField("email", email).alias("row")
            table.rewrite(
                _join_on_email(existing_df, pseudonyms_df, "left")
                .select(row)
                .select("row.*")
            )
    for temp_path in table.leftover_drafts():
        log.warning(
            "A stopped run left %s, which may hold erased emails; delete it", temp_path
        )
