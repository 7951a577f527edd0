"""Data quality reports for the raw bars in the lake."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    greatest,
    lag,
    least,
    lit,
    to_date,
    when,
)

from barhouse import schemas
from barhouse.functions.symbols import instrument_key, normalize_symbol
from barhouse.functions.times import (
    is_date_prefix_in_range,
    folder_date,
    is_date_key_in_range,
    leading_date,
    leading_time,
    minute_of_day,
    period_start,
    week_monday,
)
from barhouse.functions.values import sum_where
from barhouse.markets import LUNCH_BREAK
from barhouse.operators.bars import parse_bar_times
from barhouse.operators.dimensions import (
    INSTRUMENT_NATURAL_KEY,
    build_new_instrument_rows,
    find_shared_keys,
)
from barhouse.operators.facts import bar_counts, with_mismatch_reason
from barhouse.sources.storage import materialize
from barhouse.weeks import get_load_range


def audit_weekly_coverage(raw_bars: DataFrame) -> DataFrame:
    """Report the run date and weekday and weekend bar counts per instrument type and week.

    Loads skip weekend bars. Bars with unparseable dates form one extra null-dated row per type.
    """
    daily_counts = raw_bars.groupBy("instrument_type", "date_str").agg(
        count("*").alias("n")
    )
    daily_counts = daily_counts.withColumn("day", leading_date("date_str"))
    weekday = F.weekday("day")
    weekly_counts = daily_counts.groupBy(
        "instrument_type", week_monday("day").alias("week_monday")
    ).agg(
        F.sum("n").alias("n_rows"),
        sum_where(weekday < 5, "n").alias("n_weekday"),
        sum_where(weekday == 5, "n").alias("n_saturday"),
        sum_where(weekday == 6, "n").alias("n_sunday"),
    )
    return weekly_counts.select(
        "instrument_type",
        "week_monday",
        date_add("week_monday", 4).alias("load_friday"),
        date_add("week_monday", 6).alias("fetch_sunday"),
        date_add("week_monday", 7).alias("run_monday"),
        "n_rows",
        "n_weekday",
        "n_saturday",
        "n_sunday",
    )


def profile_raw_partitions(raw_bars: DataFrame) -> DataFrame:
    """Count rows, symbols, invalid dates/times, and misplaced and duplicate bars per partition."""
    partition_cols = ["instrument_type", *schemas.DAY_PARTITION]
    distinct_rows = raw_bars.groupBy(*partition_cols, *schemas.RAW_FILE.names).agg(
        count("*").alias("n")
    )
    symbol_day_counts = distinct_rows.groupBy(
        *partition_cols, "symbol", "date_str"
    ).agg(
        sum_where(leading_time("datetime_str").isNull(), "n").alias("n_bad_time"),
        F.sum(col("n") - 1).alias("n_surplus"),
        F.sum("n").alias("n"),
    )
    bar_date = leading_date("date_str")
    return (
        symbol_day_counts.withColumn("folder_date", folder_date())
        .groupBy("instrument_type", "folder_date")
        .agg(
            F.sum("n").alias("n_rows"),
            count_distinct("symbol").alias("n_symbols"),
            sum_where(col("symbol").isNull(), "n").alias("n_null_symbol"),
            sum_where(bar_date.isNull(), "n").alias("n_bad_date"),
            sum_where(bar_date != col("folder_date"), "n").alias("n_misfiled"),
            F.sum("n_bad_time").alias("n_bad_time"),
            F.sum("n_surplus").alias("n_surplus"),
        )
    )


def find_dimension_mismatches(
    raw_bars: DataFrame, dim_instrument: DataFrame, dim_date: DataFrame, run_date: date
) -> DataFrame:
    """Count last week's bars that dimension joins would drop or duplicate, by symbol and reason."""
    counts = bar_counts(
        raw_bars.where(is_date_prefix_in_range("date_str", get_load_range(run_date)))
    )
    return (
        with_mismatch_reason(counts, dim_instrument, dim_date)
        .where(col("reason").isNotNull())
        .groupBy("instrument_type", "symbol", "reason")
        .agg(
            F.sum("n_bars").alias("n_bars"),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )


def preview_load(
    raw_bars: DataFrame, facts: DataFrame, dim_instrument: DataFrame, run_date: date
) -> DataFrame:
    """Return before and after fact counts for each partition the weekly load would overwrite.

    `n_lost` counts the partition's existing facts from other weeks, which the overwrite would
    delete. If it is nonzero, merge corrections or backfill instead.
    """
    load_range = get_load_range(run_date)
    partition_cols = list(schemas.FACT_PARTITION)
    partition_casts = {name: col(name).cast("int") for name in schemas.DAY_PARTITION}
    counts = (
        raw_bars.where(is_date_prefix_in_range("date_str", load_range))
        .groupBy(*partition_cols, "symbol")
        .count()
    )
    counts = materialize(counts.withColumns(partition_casts), "bar-counts")
    instruments = dim_instrument.unionByName(
        build_new_instrument_rows(counts, dim_instrument)
    )
    matched = counts.join(instruments, INSTRUMENT_NATURAL_KEY)
    new_counts = matched.groupBy(*partition_cols).agg(F.sum("count").alias("n_new"))
    existing_counts = facts.groupBy(*partition_cols).agg(
        count("*").alias("n_stored"),
        count_if(~is_date_key_in_range("date_key", load_range)).alias("n_lost"),
    )
    return new_counts.join(existing_counts, partition_cols, "left").fillna(0)


def profile_late_bars(raw_bars: DataFrame) -> DataFrame:
    """Return bar counts and their cumulative share by days late, per instrument type.

    Shows how long after a week ends a load can still pick up late-arriving bars.
    """
    days_late = datediff(folder_date(), leading_date("date_str")).alias("days_late")
    delay_counts = (
        raw_bars.groupBy("instrument_type", *schemas.DAY_PARTITION, "date_str")
        .count()
        .groupBy("instrument_type", days_late)
        .agg(F.sum("count").alias("n_bars"))
        .dropna()
    )
    type_window = Window.partitionBy("instrument_type")
    running_total = F.sum("n_bars").over(type_window.orderBy("days_late"))
    return delay_counts.withColumn(
        "share_filed", running_total / F.sum("n_bars").over(type_window)
    )


def find_symbol_variants(raw_bars: DataFrame, dim_instrument: DataFrame) -> DataFrame:
    """Find symbols that differ from a known symbol only in case, padding or character width.

    Loads match symbols exactly, so each variant would become a separate instrument.
    """
    known_symbols = dim_instrument.select(col("symbol").alias("usual_symbol"))
    return (
        _count_bars_per_symbol(raw_bars)
        .withColumn("usual_symbol", normalize_symbol(col("symbol")))
        .where(col("symbol") != col("usual_symbol"))
        .join(known_symbols, "usual_symbol", "left_semi")
        .select("symbol", "usual_symbol", "n_bars")
    )


def find_key_collisions(raw_bars: DataFrame) -> DataFrame:
    """Return symbols whose hashed instrument keys collide, with their bar counts."""
    symbol_keys = _count_bars_per_symbol(raw_bars).withColumn(
        "instrument_key", instrument_key(col("symbol"))
    )
    collisions = symbol_keys.join(find_shared_keys(symbol_keys), "instrument_key")
    return collisions.select("symbol", "instrument_key", "n_symbols", "n_bars")


def _count_bars_per_symbol(raw_bars: DataFrame) -> DataFrame:
    """Count bars per symbol, materialized to prevent pushdown of expensive symbol predicates."""
    grouped = raw_bars.where(col("symbol").isNotNull()).groupBy("symbol")
    return materialize(grouped.agg(count("*").alias("n_bars")), "symbols")


def find_intraday_gaps(raw_bars: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Find intraday gaps of at least `min_minutes`, excluding the lunch break for stocks."""
    key_cols = ["instrument_type", "symbol"]
    bar_minutes = parse_bar_times(raw_bars).select(
        *key_cols, period_start("datetime", 1).alias("first_after")
    )
    # Deduplicating minutes limits each window partition to 1,440 rows.
    day_window = Window.partitionBy(to_date("first_after"), *key_cols).orderBy(
        "first_after"
    )
    lagged = bar_minutes.distinct().withColumn(
        "last_before", lag("first_after").over(day_window)
    )
    start = minute_of_day("last_before") + 1
    end = minute_of_day("first_after")
    lunch_start, lunch_end = map(lit, LUNCH_BREAK)
    lunch_overlap = greatest(
        least(end, lunch_end) - greatest(start, lunch_start), lit(0)
    )
    missing_minutes = (
        end
        - start
        - when(col("instrument_type") == "stock", lunch_overlap).otherwise(0)
    )
    gaps = lagged.select(
        *key_cols,
        "last_before",
        "first_after",
        missing_minutes.alias("missing_minutes")
    )
    return gaps.where(col("missing_minutes") >= min_minutes)
