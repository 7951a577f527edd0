"""Streaming tests: reprocessing a batch after a post-write failure must yield the same tables."""

import os
from collections import Counter
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, expr, lit

from barhouse import schemas
from barhouse.functions.sql import RAW, instrument_key
from barhouse.markets import PRIME
from barhouse.sources.layouts import CANONICAL
from barhouse.sources.snapshot import Snapshot
from barhouse.streaming import loads, queries, sql, ticks
from barhouse.streaming.replay import ReplaySource, replay_batches
from barhouse.streaming.revisions import MergeOnReadTable
from barhouse.streaming.runner import StreamRun
from tests.building import (
    TYPED_RAW,
    make_arrow_table,
    at,
    read_files,
    make_dataframe,
    make_raw_bar,
    make_tick,
    write_files,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    query_snapshot,
)


@dataclass(frozen=True)
class FailingStreamRunner(StreamRun):
    """Runner that fails once, after writing its second batch but before the checkpoint commit."""

    failures: list = field(default_factory=list)

    def for_each_batch(self, stream, write_batch):
        def write_batch_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and not self.failures:
                self.failures.append(batch_id)
                raise OSError("stopped")

        with suppress(StreamingQueryException):
            query = super().for_each_batch(stream, write_batch_and_fail)
            query.awaitTermination()
            return query
        return super().for_each_batch(stream, write_batch)


@pytest.fixture
def run(tmp_path):
    runner = FailingStreamRunner(str(tmp_path / "checkpoint"))
    yield runner
    assert runner.failures


@pytest.fixture
def tables(spark, tmp_path):
    return ticks.LiveTables(spark, str(tmp_path / "tables"), max_revisions=2)


def keep_turnover(feed, tables, run):
    trades_df = feed.where("symbol LIKE '%.T'")
    rates_df = feed.where("symbol = 'USDJPY=X'")
    return ticks.start_usd_turnover_stream(trades_df, rates_df, tables, run)


def replay_single_tick_batches(spark, start_stream, rows, tables, run):
    """Replay three ticks in the given order, one per batch."""
    timestamped_rows = [
        row | {"received_at": at(f"2025-02-0{i + 1}")} for i, row in enumerate(rows)
    ]
    source = ReplaySource(
        make_dataframe(spark, schemas.TICKS, timestamped_rows), col("received_at")
    )
    replay_batches(
        spark, partial(start_stream, source.stream, tables, run), source.deliver
    )


@pytest.mark.parametrize(
    ("keep", "table", "statement"),
    [
        pytest.param(
            ticks.keep_minute_bars, "minute_bars", sql.STREAM_MINUTE_BARS, id="bars"
        ),
        pytest.param(
            ticks.keep_quote_board, "board", sql.STREAM_LATEST_QUOTES, id="board"
        ),
        pytest.param(
            ticks.keep_sessions, "sessions", sql.STREAM_ACTIVITY_SESSIONS, id="sessions"
        ),
        pytest.param(
            ticks.keep_price_alerts, "alerts", sql.STREAM_PRICE_ALERTS, id="alerts"
        ),
        pytest.param(keep_turnover, "turnover", sql.STREAM_USD_TURNOVER, id="turnover"),
    ],
)
def test_stream_handles_out_of_order_ticks_duplicates_and_retry(
    spark, awkward_dir, tables, run, keep, table, statement
):
    ticks_df = Snapshot(spark, awkward_dir)["quote_ticks"]
    duplicated_df = ticks_df.withColumn("copy", explode(lit([1, 2])))
    arrival_time = expr(
        "timestampadd(SECOND, hash(tick_id, copy), TIMESTAMP_NTZ '2025-01-01')"
    )
    source = ReplaySource(duplicated_df, arrival_time)
    replay_batches(spark, partial(keep, source.stream, tables, run), source.deliver)
    stored_df = (
        tables.sessions() if table == "sessions" else getattr(tables, table).read()
    )
    assert_matches_sql(stored_df.drop("opened", "closed"), awkward_dir, statement)


def test_late_tick_merges_two_stored_sessions(spark, tables, run):
    rows = [
        make_tick(i, "1.T", f"2025-01-06 {time}", 1.0)
        for i, time in enumerate(["09:10", "09:00"])
    ]
    rows.append(make_tick(2, "1.T", "2025-01-06 09:05", 1.0))
    replay_single_tick_batches(spark, ticks.keep_sessions, rows, tables, run)
    expected_session = ("1.T", at("2025-01-06 09:00"), at("2025-01-06 09:10"), 3, 300)
    assert tables.daily_sessions.read(before=2).count() == 2
    assert tables.sessions().collect() == [expected_session]


def test_late_tick_merges_sessions_across_midnight(spark, tables, run):
    times = ["2025-01-07 00:04", "2025-01-06 23:54", "2025-01-06 23:59"]
    rows = [make_tick(i, "1.T", time, 1.0) for i, time in enumerate(times)]
    replay_single_tick_batches(spark, ticks.keep_sessions, rows, tables, run)
    assert tables.sessions().collect() == [("1.T", at(times[1]), at(times[0]), 3, 300)]


def test_late_fx_rate_converts_stored_hourly_turnover(spark, tables, run):
    rows = [
        make_tick(1, "1.T", "2025-01-06 09:10", 30.0),
        make_tick(2, "USDJPY=X", "2025-01-06 00:50", 150.0, utc_offset_min=0),
        make_tick(3, "USDJPY=X", "2025-01-06 00:20", 100.0, utc_offset_min=0),
    ]
    replay_single_tick_batches(spark, keep_turnover, rows, tables, run)
    assert tables.turnover.read().collect() == [
        ("1.T", at("2025-01-06"), 1, 3_000.0, 150.0, 20.0)
    ]


def test_batch_reads_only_affected_date_partitions(spark, tmp_path, monkeypatch):
    days = [f"2025-01-{day_of_month:02}" for day_of_month in range(1, 20)]
    rows = [make_tick(i, "1.T", f"{day} 09:00", 1.0) for i, day in enumerate(days)]
    rows += [rows[0], make_tick(99, "1.T", f"{days[0]} 09:00", 2.0)]
    (tmp_path / "inbox").mkdir()
    for i, row in enumerate(rows):
        pq.write_table(
            make_arrow_table(schemas.TICKS, [row]), tmp_path / f"inbox/{i}.parquet"
        )
        os.utime(tmp_path / f"inbox/{i}.parquet", (2_000_000_000 + i,) * 2)
    file_counts = Counter()
    original_revisions = MergeOnReadTable.revisions

    def revisions_spy(table, days=None, before=None):
        revisions_df = original_revisions(table, days, before)
        file_counts[table.path, before] += len(revisions_df.inputFiles())
        return revisions_df

    monkeypatch.setattr(MergeOnReadTable, "revisions", revisions_spy)
    reader = spark.readStream.schema(schemas.TICKS).option("maxFilesPerTrigger", 1)
    tables = ticks.LiveTables(spark, str(tmp_path))
    run = StreamRun(str(tmp_path / "checkpoint"))
    ticks.keep_minute_bars(
        reader.parquet(str(tmp_path / "inbox")), tables, run
    ).awaitTermination()
    files_by_batch = sorted(
        (batch_id, n_files) for (_, batch_id), n_files in file_counts.items() if n_files
    )
    assert files_by_batch == [(19, 1)] * 2 + [(20, 1)] * 2
    assert not (tmp_path / "checkpoint/state").exists()
    first_day_df = tables.minute_bars.read([date(2025, 1, 1)]).select(
        "open", "close", "n_ticks"
    )
    assert (
        first_day_df.collect() == [(1.0, 2.0, 2)]
        and tables.minute_bars.read().count() == 19
    )


def test_upsert_compacts_at_max_revisions_and_allows_last_batch_retry(spark, tmp_path):
    schema = schemas.table(key=schemas.INT, value=schemas.INT)
    table = MergeOnReadTable(spark, str(tmp_path), schema, ("key",), max_revisions=2)
    batches = [
        "(1, 1, false), (2, 2, false), (3, 3, false)",
        "(1, 4, false), (2, 2, true)",
    ]
    for batch_id, values in [
        *enumerate(batches),
        *[(2, "(1, NULL, false), (4, 5, false)")] * 2,
    ]:
        batch_df = spark.sql(f"VALUES {values} AS batch (key, value, removed)")
        table.upsert(batch_df, batch_id, table.days_of(batch_df))
    assert_same_rows(table.read(), [(1, None), (3, 3), (4, 5)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "revision=2-whole"
    }
    (tmp_path / "_finished/2").rmdir()
    assert_same_rows(table.read(), [(1, 4), (3, 3)])


def test_read_landed_frames_ignores_uncommitted_files(spark, awkward_dir, tmp_path):
    lake_dir = tmp_path / "lake"
    source = ReplaySource(
        Snapshot(spark, awkward_dir)["provider_frames"], col("fetched_at")
    )
    start_stream = partial(
        loads.land_frames,
        source.stream,
        str(lake_dir),
        StreamRun(str(tmp_path / "state")),
    )
    replay_batches(spark, start_stream, source.deliver, n_deliveries=2)
    path, content = read_files(lake_dir).popitem()
    assert content.decode().startswith(CANONICAL.header)
    write_files(lake_dir, {path.replace("part-", "part-unfinished-"): content.decode()})
    replay_batches(spark, start_stream, source.deliver)
    landed_df = loads.read_landed_frames(spark, str(lake_dir))
    assert_matches_sql(landed_df, awkward_dir, sql.STREAM_FRAMES_TO_LAKE)


def test_each_file_is_loaded_once_regardless_of_mtime(warehouse, run, tmp_path):
    lake_dir = tmp_path / "lake"
    partition_dir = lake_dir / PRIME.root / "year=2025/month=01/day=06"
    content = f"{CANONICAL.header}\n2025-01-06 09:00:00,1,2,3,4,5,1.T,2025-01-06\n"
    for n_files, mtime in enumerate(
        [2_000_000_000, 1_000_000_000, 2_000_000_001], start=1
    ):
        write_files(partition_dir, {f"upload-{n_files}.csv": content})
        os.utime(partition_dir / f"upload-{n_files}.csv", (mtime, mtime))
        loads.load_arriving_files(str(lake_dir), warehouse, run).awaitTermination()
        assert [table.read().count() for table in warehouse.star] == [1, 1, n_files]


def test_single_stream_loads_large_and_small_files(warehouse, tmp_path):
    header = f"{CANONICAL.header}\n"
    record = "2025-01-06 09:00:00,1,2,3,4,5,1.T,2025-01-06\n"
    n_copies = 100_000
    files = {"small.csv": header + record, "large.csv": header + n_copies * record}
    write_files(tmp_path / "lake" / PRIME.root / "year=2025/month=01/day=06", files)
    runner = StreamRun(str(tmp_path / "checkpoint"))
    loads.load_arriving_files(
        str(tmp_path / "lake"), warehouse, runner
    ).awaitTermination()
    assert warehouse.facts.read().count() == n_copies + 1


def test_retried_batch_does_not_duplicate_instruments(spark, warehouse, run):
    bars = [
        make_raw_bar(symbol, f"2025-01-0{day}")
        for day, symbol in enumerate("ABA", start=1)
    ]
    source = ReplaySource(
        make_dataframe(spark, TYPED_RAW, bars), col("date_str").cast(schemas.TIME)
    )
    replay_batches(
        spark,
        partial(loads.add_arriving_instruments, source.stream, warehouse, run),
        source.deliver,
    )
    instruments_df = warehouse.dim_instrument.read().select("symbol", "market")
    assert collect_sorted_rows(instruments_df) == [("A", "unknown"), ("B", "unknown")]


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir"])
def test_new_instruments_use_a_type_found_in_their_bars(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    statement = f"""
        WITH {RAW}
        SELECT DISTINCT symbol, {instrument_key("symbol")}, instrument_type
        FROM raw ANTI JOIN dim_instrument USING (symbol)
        WHERE symbol IS NOT NULL AND bar_date IS NOT NULL
    """
    allowed_rows = set(query_snapshot(snapshot_dir, statement))
    inserted_rows = collect_sorted_rows(
        queries.stream_new_instruments(spark, snapshot_dir)
    )
    assert set(inserted_rows) <= allowed_rows
    assert sorted(row[0] for row in inserted_rows) == sorted(
        {row[0] for row in allowed_rows}
    )
