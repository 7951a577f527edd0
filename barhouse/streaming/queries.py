"""Streaming queries that replay data from the snapshot directory `sf_dir`.

Recorded rows are replayed in batches, in their original order. The stream stops after each batch
and resumes from its checkpoint for the next. Each query returns the final stored table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from barhouse.functions.times import folder_date
from barhouse.functions.values import total
from barhouse.markets import STOCK_SUFFIX, WEEKLY_MARKETS, USD_JPY_SYMBOL
from barhouse.operators.bars import union_feeds
from barhouse.schemas import TIME
from barhouse.session import run_concurrently
from barhouse.sources.archive import unpack_files
from barhouse.sources.snapshot import LOAD_TIME, Snapshot
from barhouse.sources.storage import create_temp_dir
from barhouse.streaming import loads, ticks
from barhouse.streaming.replay import ReplaySource, assign_batch_number, replay_batches
from barhouse.streaming.runner import StreamRun
from barhouse.streaming.ticks import LiveTables


def stream_minute_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return minute bars, accounting for late and duplicate ticks."""
    bars = _replay_ticks(spark, sf_dir, ticks.keep_minute_bars).minute_bars
    return bars.read().drop("opened", "closed")


def stream_latest_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each symbol's latest price, with that day's open and price range."""
    return (
        _replay_ticks(spark, sf_dir, ticks.keep_quote_board).board.read().drop("opened")
    )


def stream_activity_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks, ending a session after a gap of more than five minutes."""
    return _replay_ticks(spark, sf_dir, ticks.keep_sessions).sessions()


def stream_price_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15-minute sliding windows in which a symbol's price range exceeds 0.5%."""
    return _replay_ticks(spark, sf_dir, ticks.keep_price_alerts).alerts.read()


def stream_usd_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stock's hourly turnover in JPY and USD from the trade and FX rate feeds."""

    def start_query(
        tick_stream: DataFrame, tables: LiveTables, run: StreamRun
    ) -> StreamingQuery:
        trades = tick_stream.where(col("symbol").endswith(STOCK_SUFFIX))
        rates = tick_stream.where(col("symbol") == USD_JPY_SYMBOL)
        return ticks.start_usd_turnover_stream(trades, rates, tables, run)

    return _replay_ticks(spark, sf_dir, start_query).turnover.read()


def _replay_ticks(
    spark: SparkSession,
    sf_dir: str,
    start_query: Callable[[DataFrame, LiveTables, StreamRun], StreamingQuery],
) -> LiveTables:
    source = ReplaySource(Snapshot(spark, sf_dir)["quote_ticks"], col("received_at"))
    tables = LiveTables(spark, create_temp_dir(spark, "live-tables"))
    replay_batches(
        spark,
        partial(start_query, source.stream, tables, _create_stream_run(spark)),
        source.deliver,
    )
    return tables


def stream_frames_to_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the provider's downloads into a new lake and return its contents."""
    source = ReplaySource(Snapshot(spark, sf_dir)["provider_frames"], col("fetched_at"))
    lake_dir = create_temp_dir(spark, "lake")
    replay_batches(
        spark,
        partial(loads.land_frames, source.stream, lake_dir, _create_stream_run(spark)),
        source.deliver,
    )
    return loads.read_landed_frames(spark, lake_dir)


def stream_late_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream files into a new warehouse and aggregate facts by type, partition and date key."""
    snapshot = Snapshot(spark, sf_dir)
    files = snapshot["lake_files"]
    warehouse = snapshot.new_warehouse()
    lake_dir = create_temp_dir(spark, "lake")
    batch_col = assign_batch_number(files, col("modified_at"))
    start_query = partial(
        loads.load_arriving_files,
        lake_dir,
        warehouse,
        _create_stream_run(spark),
        lambda: LOAD_TIME,
    )
    replay_batches(
        spark,
        start_query,
        lambda batch_number: unpack_files(
            files.where(batch_col == batch_number), lake_dir
        ),
    )
    facts = warehouse.facts.read().withColumn("folder_date", folder_date())
    return facts.groupBy("instrument_type", "folder_date", "date_key").agg(
        count("*").alias("n_facts"),
        count("datetime").alias("n_timed"),
        total("volume").alias("volume"),
    )


def stream_new_instruments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the instruments that the three raw feeds add to the existing dimension."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.new_warehouse("dim_instrument")
    arrival_time = folder_date().cast(TIME)
    sources = run_concurrently(
        spark,
        (
            partial(ReplaySource, snapshot.raw_bars(market), arrival_time)
            for market in WEEKLY_MARKETS
        ),
    )
    raw_bars = union_feeds(*(source.stream for source in sources))
    start_query = partial(
        loads.add_arriving_instruments, raw_bars, warehouse, _create_stream_run(spark)
    )
    replay_batches(spark, start_query, *(source.deliver for source in sources))
    new_instruments = warehouse.dim_instrument.read().exceptAll(
        snapshot["dim_instrument"]
    )
    return new_instruments.select("symbol", "instrument_key", "instrument_type")


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(create_temp_dir(spark, "checkpoint"))
