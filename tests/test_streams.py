"""Test that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import re
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    make_df,
    orders,
    rows_read_by_stage,
    sorted_rows,
)
from tests.tiny_shop import hit, order
from tillhouse.functions.dates import utc_today
from tillhouse.plans.silver import write_silver
from tillhouse.sales.report import REPORT_WINDOW, compute_net_units_in_window
from tillhouse.sources.extracts import EXTRACT_SCHEMAS, RUN_DATE, import_extracts
from tillhouse.sources.schemas import CLICKSTREAM, TRANSACTIONS
from tillhouse.sources.table import Table
from tillhouse.streaming import ingest, sales, sql, traffic
from tillhouse.streaming.live import arrivals
from tillhouse.streaming.replay import replay

HITS, ORDERS = "clickstream", "transaction_log"
STREAMS = {
    "bronze": (ingest.clickstream_to_bronze, [HITS], sql.STREAM_CLICKSTREAM_TO_BRONZE),
    "silver": (
        partial(ingest.transactions_to_silver, run_date=RUN_DATE),
        [ORDERS],
        sql.STREAM_TRANSACTIONS_TO_SILVER,
    ),
    "users": (ingest.users_to_current, ["users"], sql.STREAM_USERS_UPSERT),
    "net_sales": (sales.monthly_net_sales, [ORDERS], sql.STREAM_MONTHLY_NET_SALES),
    "users_compacted": (
        partial(ingest.users_to_current, fold_after=1),
        ["users"],
        sql.STREAM_USERS_UPSERT,
    ),
    "confirmations": (
        sales.order_confirmations,
        [HITS, ORDERS],
        sql.STREAM_ORDER_CONFIRMATION_MATCH,
    ),
    "reconciliation": (
        traffic.daily_reconciliation,
        [HITS],
        sql.STREAM_DAILY_RECONCILIATION,
    ),
    "page_traffic": (
        traffic.hourly_page_traffic,
        [HITS],
        sql.STREAM_HOURLY_PAGE_TRAFFIC,
    ),
    "sessions": (traffic.visitor_sessions, [HITS], sql.STREAM_VISITOR_SESSIONS),
}


def fail_once_after_each_table_write(monkeypatch) -> set[str]:
    """Fail the micro-batch after the first successful write to each table or its merge path."""
    failed_paths, original_write = set(), Table._write

    def write_then_fail(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        target_path = re.sub(r"\.merge/\w+$", ".merge", table.path)
        if target_path not in failed_paths:
            failed_paths.add(target_path)
            raise OSError("stopped for the test")

    monkeypatch.setattr(Table, "_write", write_then_fail)
    return failed_paths


def count_state_updates(query) -> int:
    """Return the number of state rows updated across the query's recent micro-batches."""
    batches = query.recentProgress
    return sum(
        state.numRowsUpdated for batch in batches for state in batch.stateOperators
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    spark, lake, awkward_shop, tmp_path, monkeypatch, name
):
    job, feeds, expected_sql = STREAMS[name]
    import_extracts(lake, awkward_shop, ["control_totals"])
    sources = {
        feed: Table(spark, str(tmp_path / feed), EXTRACT_SCHEMAS[feed])
        for feed in feeds
    }

    def write_input_half(half: int) -> None:
        for feed, source in sources.items():
            rows = pq.read_table(f"{awkward_shop}/{feed}.parquet")
            shuffled = Random(3).sample(range(rows.num_rows), rows.num_rows)
            Path(source.path).mkdir(exist_ok=True)
            pq.write_table(
                rows.take(shuffled[half::2]), f"{source.path}/{half}.parquet"
            )

    def run_stream():
        stream = job(lake, *map(arrivals, sources.values()))
        stream.catch_up()
        return stream.table

    write_input_half(0)
    run_stream()
    write_input_half(1)
    failed_paths = fail_once_after_each_table_write(monkeypatch)
    table = None
    while table is None:
        try:
            table = run_stream()
        except StreamingQueryException as error:
            assert "stopped for the test" in str(error) and len(failed_paths) < 10

    assert failed_paths
    assert len(list(Path(f"{table.path}.merge").glob("*/_SUCCESS"))) <= 1
    assert (
        assert_matches_sql(table.read().drop("entries"), awkward_shop, expected_sql) > 0
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_runs_multiple_batches_without_modifying_source(
    spark, lake, tmp_path, files
):
    rows = [order(f"W{i}", "2023-03-01") for i in range(6)]
    history = Table(spark, str(tmp_path / "history"), TRANSACTIONS)
    writer = make_df(spark, TRANSACTIONS, rows).coalesce(1).write
    writer.option("maxRecordsPerFile", len(rows) // files).parquet(history.path)
    files_before = list_data_files(history.path)

    silver_df = replay(ingest.transactions_to_silver, lake, history)
    assert_rows_equal(
        silver_df.select("order_id"), [(row["order_id"],) for row in rows]
    )
    commits_dir = Path(lake.stream_checkpoint("transactions_to_silver"), "commits")
    assert len(list(commits_dir.glob("[0-9]*"))) == 3
    assert list_data_files(history.path) == files_before


def test_run_one_batch_terminates_without_new_files_and_propagates_errors(
    spark, lake, monkeypatch
):
    stage = lake.stage(HITS)
    stage.append(make_df(spark, CLICKSTREAM, [hit(1, "2023-03-01")]))
    stream = ingest.clickstream_to_bronze(lake, arrivals(stage))
    for _ in range(2):
        stream.run_one_batch()
        assert stream.table.read().count() == 1

    stage.append(make_df(spark, CLICKSTREAM, [hit(2, "2023-03-01")]))
    fail_once_after_each_table_write(monkeypatch)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        stream.run_one_batch()


def test_late_hit_merges_sessions_across_midnight(spark, lake):
    stage = lake.stage(HITS)

    def stage_hits(*timestamps):
        hits = [hit(ts, "1970-01-02", hit_time_gmt=ts) for ts in timestamps]
        stage.append(make_df(spark, CLICKSTREAM, hits))

    stage_hits(86_000, 89_600)
    stream = traffic.visitor_sessions(lake, arrivals(stage))
    query = stream.start("0 seconds")
    try:
        query.processAllAvailable()
        assert stream.table.read().count() == 2
        stage_hits(87_800, 89_600)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(stream.table.read(), [(1, 1, 86_000, 89_600, 3, False)])


def test_sessions_stream_updates_state_once_per_hit(spark, lake):
    stage = lake.stage(HITS)
    for timestamps in ((1_000, 1_010, 9_000), (20, 1_020, 20_000)):
        hits = [hit(ts, "1970-01-01", hit_time_gmt=ts) for ts in timestamps]
        stage.append(make_df(spark, CLICKSTREAM, hits))
        stream = traffic.visitor_sessions(lake, arrivals(stage))
        assert count_state_updates(stream.catch_up()) == len(timestamps)

    sessions_df = stream.table.read().select("start_time_gmt", "end_time_gmt", "hits")
    assert_rows_equal(
        sessions_df, [(20, 1_020, 4), (9_000, 9_000, 1), (20_000, 20_000, 1)]
    )


@pytest.mark.parametrize(
    "name", ["bronze", "net_sales", "reconciliation", "page_traffic", "sessions"]
)
def test_rows_read_by_small_batch_do_not_grow_with_history(
    spark, lake, monkeypatch, name
):
    job, (feed,), _ = STREAMS[name]
    stage = lake.stage(feed)
    original_read = Table.read
    rows_read = []

    def stage_and_process(ids, day="2023-03-01"):
        make_row = (
            hit
            if feed == HITS
            else lambda n, date_str: order(f"W{n}", date_str, email=str(n))
        )
        rows = [make_row(row_id, day) | {"visid_low": row_id} for row_id in ids]
        stage.append(make_df(spark, stage.schema, rows).coalesce(1))
        job(lake, arrivals(stage)).catch_up()

    def read_and_count(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        rows_read[-1] += df.count()
        return df

    for history_ids in (range(100, 200), range(1000, 1900)):
        stage_and_process(history_ids)
        rows_read.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(Table, "read", read_and_count)
            # Sessions are read by date, so their worst case is a hit with a timestamp of epoch 0.
            stage_and_process(
                [len(rows_read)], "1970-01-01" if name == "sessions" else "2023-03-01"
            )
    assert max(rows_read) < 10


def test_bronze_stream_deduplicates_against_existing_rows(spark, lake):
    hits = [hit(1, "2023-03-01"), hit(2, "2023-03-01"), hit(3, "2023-03-02")]
    lake.bronze(HITS).overwrite(make_df(spark, CLICKSTREAM, hits[:1]))
    lake.stage(HITS).append(make_df(spark, CLICKSTREAM, hits))
    ingest.clickstream_to_bronze(lake, arrivals(lake.stage(HITS))).catch_up()
    assert_rows_equal(lake.bronze(HITS).read().select("hitid_low"), [(1,), (2,), (3,)])


def test_bronze_stream_scans_new_batch_once(spark, lake):
    hits = [hit(hit_id, "2023-03-01") for hit_id in (1, 1, 2)]
    lake.stage(HITS).append(make_df(spark, CLICKSTREAM, hits))
    stream = ingest.clickstream_to_bronze(lake, arrivals(lake.stage(HITS)))
    assert sorted(rows_read_by_stage(spark, stream.catch_up)) == [0, len(hits)]
    assert_rows_equal(stream.table.read().select("hitid_low"), [(1,), (2,)])


def test_bronze_stream_deduplicates_nulls_and_blanks_across_replayed_and_empty_batches(
    spark, lake, monkeypatch
):
    stage = lake.stage(HITS)
    original_append_once = Table.append_once
    hits = [hit(1, "2023-03-01", email=email) for email in (None, "", " ")]
    hits.append({"utc_date": hits[0]["utc_date"]})
    late_hit = hit(2, "2020-01-01")

    def stage_and_process(rows):
        stage.append(make_df(spark, CLICKSTREAM, rows))
        ingest.clickstream_to_bronze(lake, arrivals(stage)).catch_up()

    def append_then_fail(*args):
        original_append_once(*args)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "append_once", append_then_fail)
        stage_and_process(hits * 2)
    for rows in (hits, [*hits, late_hit], [late_hit]):
        stage_and_process(rows)
    assert_rows_equal(
        lake.bronze(HITS).read(),
        sorted_rows(make_df(spark, CLICKSTREAM, [*hits, late_hit])),
    )


def test_net_sales_drops_month_when_return_cancels_its_last_purchase(spark, lake):
    def stage_and_process(*rows):
        lake.stage(ORDERS).append(orders(spark, rows))
        stream = sales.monthly_net_sales(lake, arrivals(lake.stage(ORDERS)))
        stream.catch_up()
        return stream.table.read().select("transaction_year", "total_items_sold")

    purchases = [
        ("a", "purchase", ["product0"], day) for day in ("2020-05-01", "2021-05-01")
    ]
    assert_rows_equal(stage_and_process(*purchases), [(2020, 1), (2021, 1)])
    assert_rows_equal(
        stage_and_process(("a", "return", ["product0"], "2022-05-01")), [(2021, 0)]
    )


def test_net_sales_keeps_one_state_row_and_exact_totals_for_daily_customer(spark, lake):
    stage = lake.stage(ORDERS)
    num_days = (REPORT_WINDOW.last - REPORT_WINDOW.first).days + 1
    days = [
        str(REPORT_WINDOW.first + timedelta(days=offset)) for offset in range(num_days)
    ]

    for txn_type, txn_days in (
        ("purchase", days[40:]),
        ("return", days),
        ("purchase", days),
    ):
        rows = [
            (email, txn_type, ["product0"] * (1 + i % 3), day)
            for i, day in enumerate(txn_days)
            for email in ("a", None)
        ]
        stage.append(orders(spark, [*rows, ("b", "purchase", ["product0"], days[0])]))
        stream = sales.monthly_net_sales(lake, arrivals(stage))
        assert count_state_updates(stream.catch_up()) == 3
        expected = compute_net_units_in_window(stage.read(), REPORT_WINDOW).collect()
        assert_rows_equal(stream.table.read().drop("entries"), expected)


def test_silver_stream_reports_invalid_timestamps_and_blocks_batch_writes(spark, lake):
    rows = [
        order("W1", "2023-03-01", transaction_timestamp="n/a"),
        order("W2", "2023-03-01"),
    ]
    lake.stage(ORDERS).append(make_df(spark, TRANSACTIONS, rows))
    start_date = utc_today()
    stream = ingest.transactions_to_silver(lake, arrivals(lake.stage(ORDERS)))
    assert (
        stream.catch_up()
        .lastProgress.observedMetrics["timestamps"]
        .unreadable_timestamps
        == 1
    )
    lake.stage(ORDERS).append(make_df(spark, TRANSACTIONS, rows * 2))
    stream.catch_up()
    assert_rows_equal(
        ingest.get_timestamp_counts_table(lake).read(), [(0, 2, 1), (1, 4, 2)]
    )
    assert (
        str(start_date) <= stream.table.read().first().last_modified <= str(utc_today())
    )
    with pytest.raises(RuntimeError, match="written by a stream"):
        write_silver(lake, make_df(spark, TRANSACTIONS, rows))


def test_silver_stream_rejects_table_written_by_batch_jobs(spark, lake):
    df = make_df(spark, TRANSACTIONS, [order("W1", "2023-03-01")])
    write_silver(lake, df)
    lake.stage(ORDERS).append(df)
    with pytest.raises(RuntimeError, match="written by batch jobs"):
        ingest.transactions_to_silver(lake, arrivals(lake.stage(ORDERS)))
