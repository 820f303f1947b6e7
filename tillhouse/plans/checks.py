"""Run data quality checks and store their results."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.quality.drift import ColumnSpecs, detect_schema_drift, columns_of
from tillhouse.quality.profile import TableProfile, add_missing_columns, profile_table
from tillhouse.quality.reconcile import reconcile_daily_counts
from tillhouse.quality.rules import count_rule_violations, split_valid_invalid
from tillhouse.quality.verdicts import verdicts
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake, publish
from tillhouse.sources.shapes import SchemaGroup
from tillhouse.sources.table import Table

log = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """Raised when a blocking data quality check fails."""


def write_profile(
    lake: Lake, table_name: str, df: DataFrame, run_date: date
) -> TableProfile:
    """Profile ``df`` with its table's checks, write the results and return the stored profile."""
    profile = profile_table(table_name, df)
    reports = _write_reports(
        lake, table_name, run_date, {"profile": profile.findings, **profile.listings}
    )
    return replace(profile, findings=reports.pop("profile"), listings=reports)


def validate_fetch(
    lake: Lake,
    table_name: str,
    run_date: date,
    baseline_schema: ColumnSpecs,
    staged_table: Table,
    control_totals: Table,
) -> DataFrame:
    """Check a fetch's schema, profile and control totals, store the reports and return verdicts.

    The fetch is read with its source schema, so schema drift cannot prevent the checks running.
    """
    schema_groups = staged_table.shapes()
    staged_df = staged_table.read_as_delivered(schema_groups)
    profile = profile_table(table_name, staged_df)
    reports = {
        "columns": detect_schema_drift(
            lake.spark, baseline_schema, columns_of(schema_groups)
        ),
        "profile": profile.findings,
        **profile.listings,
    }
    if table_name == "clickstream":
        hits_df = add_missing_columns(staged_df, staged_table.schema).withColumn(
            "utc_date", F.try_to_date("utc_date")
        )
        reports["reconciliation"] = reconcile_daily_counts(
            hits_df, control_totals.read()
        )
    stored_reports = _write_reports(lake, table_name, run_date, reports)
    results_df = verdicts(
        stored_reports["columns"],
        stored_reports["profile"],
        stored_reports.get("reconciliation"),
    )
    return lake.store_findings("verdicts", table_name, run_date, results_df)


def check_stage(
    lake: Lake, table_name: str, run_date: date, fail_on: Collection[str] = ()
) -> DataFrame:
    """Validate a staged table. Only failures of the checks named in ``fail_on`` raise an error."""
    baseline_schema = _get_baseline_schema(lake, table_name, run_date)
    tables = lake.stage(table_name), lake.control_totals()
    results_df = validate_fetch(lake, table_name, run_date, baseline_schema, *tables)
    if fail_on:
        passed = dict(results_df.select("check_name", "passed").collect())
        if unknown := set(fail_on) - set(passed):
            raise ValueError(
                f"Unknown checks {sorted(unknown)}; choose from {sorted(passed)}"
            )
        if failed := [name for name in fail_on if not passed[name]]:
            raise DataQualityError(
                f"The staged {table_name} failed: {', '.join(failed)}"
            )
    return results_df


def record_loaded_schema(
    lake: Lake, table_name: str, schema_groups: Sequence[SchemaGroup]
) -> None:
    """Record a loaded fetch's schema for the next drift check, and warn about dropped columns."""
    columns = columns_of(schema_groups)
    declared_cols = lake.feed(table_name).schema.names
    if dropped_cols := [name for name in columns if name not in declared_cols]:
        log.warning(
            "Undeclared columns of %s were dropped: %s",
            table_name,
            ", ".join(dropped_cols),
        )
    if columns:
        lake.schema_note(f"{table_name}/loaded").write_json(columns)


def _get_baseline_schema(lake: Lake, table_name: str, run_date: date) -> ColumnSpecs:
    """Return the last schema loaded before this run date's first check, or else bronze's schema."""
    baseline_file = lake.schema_note(f"{table_name}/before_{run_date}")
    if not baseline_file.exists():
        loaded_schema = lake.schema_note(f"{table_name}/loaded").read_json()
        baseline_file.write_json(
            loaded_schema or columns_of(lake.bronze(table_name).shapes())
        )
    return baseline_file.read_json()


def quarantine_invalid(
    lake: Lake, table_name: str, df: DataFrame, rules: Mapping[str, str], run_date: date
) -> DataFrame:
    """Write valid rows to silver and invalid rows to quarantine; return the quarantined rows."""
    valid_df, invalid_df = split_valid_invalid(df, rules)
    writes = (
        partial(
            publish,
            lake.quarantine(f"invalid_{table_name}", invalid_df.schema),
            invalid_df,
        ),
        partial(
            lake.silver(f"valid_{table_name}", valid_df.schema).overwrite, valid_df
        ),
    )
    quarantined_df, _ = run_concurrently(lake.spark, writes)
    lake.store_findings(
        "broken_rules",
        table_name,
        run_date,
        count_rule_violations(quarantined_df, rules),
    )
    return quarantined_df


def _write_reports(
    lake: Lake, table_name: str, run_date: date, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    writes = (
        partial(lake.store_findings, report_name, table_name, run_date, report_df)
        for report_name, report_df in reports.items()
    )
    return dict(zip(reports, run_concurrently(lake.spark, writes)))
