"""Streaming queries that incrementally update tables from the live tick feed.

The queries accept arbitrarily late ticks without using Spark's state store. Processed ticks and
results are partitioned by day, and each batch reads and updates only the partitions it affects.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    struct,
    timestamp_add,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barhouse.functions.times import period_start, to_utc
from barhouse.functions.values import is_valid_price, total
from barhouse.operators.ticks import get_priced_ticks, tick_order
from barhouse.schemas import BIGINT, DOUBLE, STRING, TIME, extend_schema, table
from barhouse.session import run_concurrently
from barhouse.sources.storage import materialize, temporary_work
from barhouse.streaming.revisions import MergeOnReadTable
from barhouse.streaming.runner import StreamRun

SESSION_GAP_MINUTES = 5
ALERT_MINUTES, ALERT_STEP_MINUTES = 15, 5

# Orders ticks within a symbol. Aggregated rows store the sort keys of their first and last prices.
TICK_SORT_KEY = table(ts=TIME, tick_id=BIGINT)
MINUTE_BARS = table(
    symbol=STRING,
    bar_start=TIME,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=BIGINT,
    n_ticks=BIGINT,
    opened=TICK_SORT_KEY,
    closed=TICK_SORT_KEY,
)
PRICE_RANGES = table(symbol=STRING, window_start=TIME, high=DOUBLE, low=DOUBLE)
ALERTS = extend_schema(PRICE_RANGES, ratio=DOUBLE)
SESSIONS = table(
    symbol=STRING, first_ts=TIME, last_ts=TIME, n_ticks=BIGINT, volume=BIGINT
)
LATEST_QUOTES = table(
    symbol=STRING,
    tick_id=BIGINT,
    ts=TIME,
    price=DOUBLE,
    day_open=DOUBLE,
    day_high=DOUBLE,
    day_low=DOUBLE,
    opened=TICK_SORT_KEY,
)
HOURLY_RATES = table(utc_hour=TIME, rate=DOUBLE, closed=TICK_SORT_KEY)
TURNOVER = table(
    symbol=STRING,
    utc_hour=TIME,
    n_trades=BIGINT,
    turnover_jpy=DOUBLE,
    rate=DOUBLE,
    turnover_usd=DOUBLE,
)


class LiveTables:
    """The tables under `path` that the tick streams maintain."""

    def __init__(self, spark: SparkSession, path: str, max_revisions: int = 16) -> None:
        def make_table(
            name: str, schema: StructType, *key: str, time: str | None = None
        ) -> MergeOnReadTable:
            primary_key = (*key, time) if time else key
            return MergeOnReadTable(
                spark, f"{path}/{name}", schema, primary_key, time, max_revisions
            )

        self.minute_bars = make_table(
            "minute_bars", MINUTE_BARS, "symbol", time="bar_start"
        )
        self.price_ranges = make_table(
            "price_ranges", PRICE_RANGES, "symbol", time="window_start"
        )
        self.alerts = make_table("price_alerts", ALERTS, "symbol", time="window_start")
        self.daily_sessions = make_table(
            "daily_sessions", SESSIONS, "symbol", time="first_ts"
        )
        self.turnover = make_table("usd_turnover", TURNOVER, "symbol", time="utc_hour")
        self.hourly_rates = make_table("hourly_rates", HOURLY_RATES, time="utc_hour")
        self.board = make_table("quote_board", LATEST_QUOTES, "symbol")

    def sessions(self) -> DataFrame:
        """Return sessions merged across midnight. Storage splits them to keep days independent."""
        sessionized = _assign_session_ids(
            self.daily_sessions.read(), ["symbol"], ["first_ts"]
        )
        return (
            sessionized.groupBy("symbol", "session")
            .agg(*_build_session_aggregates())
            .drop("session")
        )


def get_processed_ticks_table(target: MergeOnReadTable) -> MergeOnReadTable:
    """Return the table that tracks which ticks have been processed into `target`."""
    path = f"{target.path}_ticks"
    key = tuple(TICK_SORT_KEY.names)
    return MergeOnReadTable(
        target.spark, path, TICK_SORT_KEY, key, "ts", target.max_revisions
    )


def keep_minute_bars(
    ticks: DataFrame, tables: LiveTables, run: StreamRun
) -> StreamingQuery:
    """Maintain one OHLCV bar per symbol and minute, updating it when late ticks arrive."""
    bars = tables.minute_bars

    def upsert_batch(new_ticks: DataFrame, batch_id: int, days: list[date]) -> None:
        bar_cols = dict.fromkeys(("open", "high", "low", "close"), col("price"))
        bar_cols |= {
            "bar_start": period_start("ts", 1),
            "volume": col("size"),
            "n_ticks": lit(1),
        }
        bar_cols |= dict.fromkeys(("opened", "closed"), tick_order())
        updates = _aggregate_updated_keys(
            _union_stored_and_new(
                bars.read(days, batch_id), new_ticks.withColumns(bar_cols)
            ),
            bars,
            open=min_by("open", "opened"),
            high=F.max("high"),
            low=F.min("low"),
            close=max_by("close", "closed"),
            volume=total("volume"),
            n_ticks=F.sum("n_ticks"),
            opened=F.min("opened"),
            closed=F.max("closed"),
        )
        bars.upsert(updates, batch_id, days)

    return _foreach_deduplicated_batch(
        ticks, get_processed_ticks_table(bars), run, upsert_batch
    )


def keep_price_alerts(
    ticks: DataFrame, tables: LiveTables, run: StreamRun, max_ratio: float = 1.005
) -> StreamingQuery:
    """Maintain an alert for each 15-minute sliding window whose high/low ratio exceeds `max_ratio`.

    Duplicate ticks cannot change a high or low, and ranges only widen, so no alert is retracted.
    """
    ranges = tables.price_ranges

    @temporary_work()
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        buckets = batch.groupBy(
            "symbol", period_start("ts", ALERT_STEP_MINUTES).alias("step")
        )
        buckets = buckets.agg(F.max("price").alias("high"), F.min("price").alias("low"))
        offset = explode(lit(list(range(0, ALERT_MINUTES, ALERT_STEP_MINUTES))))
        window_start = timestamp_add("MINUTE", -col("earlier"), "step")
        new_ranges = buckets.withColumn("earlier", offset).withColumn(
            "window_start", window_start
        )
        new_ranges = materialize(new_ranges, "fresh-ranges")
        days = ranges.days_of(new_ranges)
        combined = _union_stored_and_new(ranges.read(days, batch_id), new_ranges)
        updates = _aggregate_updated_keys(
            combined, ranges, high=F.max("high"), low=F.min("low")
        )
        ranges.upsert(updates, batch_id, days)
        with_ratio = updates.withColumn("ratio", col("high") / col("low"))
        tables.alerts.upsert(with_ratio.where(col("ratio") > max_ratio), batch_id, days)

    return run.for_each_batch(ticks.where(is_valid_price("price")), upsert_batch)


def keep_quote_board(
    ticks: DataFrame, tables: LiveTables, run: StreamRun
) -> StreamingQuery:
    """Maintain each symbol's latest price and that day's open, high and low.

    A stored row summarises all earlier ticks and duplicates have no effect, so no other state is
    needed.
    """
    latest_quotes = tables.board

    @temporary_work()
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        daily_price_cols = dict.fromkeys(
            ("day_open", "day_high", "day_low"), col("price")
        )
        new_quotes = batch.withColumns(daily_price_cols | {"opened": tick_order()})
        daily_summary = struct(
            F.max(struct("ts", "tick_id", "price")).alias("last"),
            F.min(struct("opened", "day_open")).alias("first"),
            F.max("day_high").alias("day_high"),
            F.min("day_low").alias("day_low"),
            bool_or("is_fresh").alias("is_fresh"),
        )
        updates = (
            _union_stored_and_new(latest_quotes.read(before=batch_id), new_quotes)
            .groupBy("symbol", to_date("ts"))
            .agg(daily_summary.alias("day"))
            .groupBy("symbol")
            .agg(F.max("day").alias("day"))
            .where("day.is_fresh")
            .select("symbol", "day.*", "day.last.*", "day.first.*")
        )
        updates = materialize(updates, "changed-quotes")
        latest_quotes.upsert(updates, batch_id, latest_quotes.days_of(updates))

    return run.for_each_batch(ticks.where(is_valid_price("price")), upsert_batch)


def keep_sessions(
    ticks: DataFrame, tables: LiveTables, run: StreamRun
) -> StreamingQuery:
    """Maintain per-symbol sessions of ticks that are at most `SESSION_GAP_MINUTES` apart.

    Ticks in the same time bucket of that length always share a session. Each batch is
    pre-aggregated into these buckets, so a symbol contributes at most a few hundred rows per day to
    the merge, regardless of its tick volume.
    """
    sessions = tables.daily_sessions

    def upsert_batch(new_ticks: DataFrame, batch_id: int, days: list[date]) -> None:
        buckets = new_ticks.groupBy(
            "symbol", period_start("ts", SESSION_GAP_MINUTES)
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_ticks"),
            total("size").alias("volume"),
        )
        intervals = _union_stored_and_new(sessions.read(days, batch_id), buckets)
        sessions.upsert(_compute_session_changes(intervals), batch_id, days)

    return _foreach_deduplicated_batch(
        ticks, get_processed_ticks_table(sessions), run, upsert_batch
    )


def _assign_session_ids(
    intervals: DataFrame, partition_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Add a `session` id to each interval, numbered within its window partition."""
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    prev_end = F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_start = col("first_ts") > prev_end + make_dt_interval(
        mins=lit(SESSION_GAP_MINUTES)
    )
    flagged = intervals.withColumn("opens", is_start)
    return flagged.withColumn("session", count_if("opens").over(window))


def _build_session_aggregates() -> list[Column]:
    agg_funcs = {"first_ts": F.min, "last_ts": F.max, "n_ticks": F.sum, "volume": F.sum}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _compute_session_changes(intervals: DataFrame) -> DataFrame:
    """Return new and extended sessions, plus tombstones for stored sessions merged into them."""
    with_day = intervals.withColumn("day", to_date("first_ts"))
    stored_starts = collect_list(when(~col("is_fresh"), col("first_ts"))).alias(
        "starts"
    )
    merged = (
        _assign_session_ids(with_day, ["symbol", "day"], ["first_ts", "is_fresh"])
        .groupBy("symbol", "day", "session")
        .agg(
            *_build_session_aggregates(),
            stored_starts,
            bool_or("is_fresh").alias("changed"),
        )
        .where("changed")
        .withColumn("start", explode(array_union("starts", array("first_ts"))))
    )
    changes = merged.withColumn("removed", col("start") != col("first_ts"))
    return changes.withColumn("first_ts", col("start"))


def start_usd_turnover_stream(
    trades: DataFrame, rates: DataFrame, tables: LiveTables, run: StreamRun
) -> StreamingQuery:
    """Maintain each stock's hourly turnover, converted at the last USD/JPY rate of that UTC hour.

    Both feeds are aggregated by hour before the join, so at most one rate per hour is broadcast.
    When a late rate arrives, the stored turnover for its hour is converted again.
    """
    turnover = tables.turnover
    hourly_rates = tables.hourly_rates

    def upsert_batch(new_ticks: DataFrame, batch_id: int, days: list[date]) -> None:
        new_ticks = new_ticks.withColumns(
            {
                "utc_hour": period_start("ts", 60),
                "rate": col("price"),
                "closed": tick_order(),
                "n_trades": lit(1),
                "turnover_jpy": col("price") * col("size"),
            }
        )
        quotes = _union_stored_and_new(
            hourly_rates.read(days, batch_id), new_ticks.where("NOT is_trade")
        )
        latest_rates = _aggregate_updated_keys(
            quotes, hourly_rates, rate=max_by("rate", "closed"), closed=F.max("closed")
        )
        hourly_rates.upsert(latest_rates, batch_id, days)

        stored = turnover.read(days, batch_id).drop("turnover_usd")
        hourly = _union_stored_and_new(stored, new_ticks.where("is_trade")).groupBy(
            *turnover.key
        )
        hourly = hourly.agg(
            F.sum("n_trades").alias("n_trades"),
            F.sum("turnover_jpy").alias("turnover_jpy"),
            bool_or("is_fresh").alias("is_fresh"),
            first("rate").alias("former_rate"),
        )
        joined = hourly.join(
            broadcast(hourly_rates.read(days, batch_id + 1)), "utc_hour", "left"
        )
        updates = joined.where(
            col("is_fresh") | ~col("rate").eqNullSafe(col("former_rate"))
        )
        turnover_usd = col("turnover_jpy") / col("rate")
        turnover.upsert(
            updates.withColumn("turnover_usd", turnover_usd), batch_id, days
        )

    feeds = (
        trades.where(col("size") > 0)
        .withColumn("is_trade", lit(True))
        .unionByName(rates.withColumn("is_trade", lit(False)))
        .withColumn("ts", to_utc("ts", "utc_offset_min"))
    )
    return _foreach_deduplicated_batch(
        feeds, get_processed_ticks_table(turnover), run, upsert_batch, "is_trade"
    )


def _foreach_deduplicated_batch(
    ticks: DataFrame,
    processed: MergeOnReadTable,
    run: StreamRun,
    write_batch: Callable[[DataFrame, int, list[date]], None],
    *extra_cols: str,
) -> StreamingQuery:
    """Call `write_batch` with each batch's not yet processed priced ticks and partition dates."""

    @temporary_work()
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            get_priced_ticks(batch, "size", *extra_cols), "arrived-ticks"
        )
        days = processed.days_of(incoming)
        new_ticks = incoming.join(
            processed.revisions(days, batch_id), "tick_id", "left_anti"
        )
        new_ticks = materialize(new_ticks, "fresh-ticks")
        writes = (
            partial(fn, new_ticks, batch_id, days)
            for fn in (processed.upsert, write_batch)
        )
        run_concurrently(batch.sparkSession, writes)

    return run.for_each_batch(ticks, process_batch)


def _union_stored_and_new(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    flagged = new_df.select(*stored_df.columns).withColumn("is_fresh", lit(True))
    return stored_df.withColumn("is_fresh", lit(False)).union(flagged)


def _aggregate_updated_keys(
    df: DataFrame, target: MergeOnReadTable, **aggregates: Column
) -> DataFrame:
    """Aggregate stored and new rows by key, returning only the keys that have new rows."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    aggregated = df.groupBy(*target.key).agg(
        *agg_exprs, bool_or("is_fresh").alias("is_fresh")
    )
    return aggregated.where("is_fresh")
