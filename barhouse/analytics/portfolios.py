"""Point-in-time backtests of stock portfolios, without look-ahead bias."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    first,
    lit,
    max_by,
    product,
    unix_date,
)

from barhouse.functions.times import date_key_to_date, week_monday
from barhouse.operators.daily import (
    get_daily_closes,
    filter_stock_facts,
    compute_stock_returns,
)
from barhouse.operators.history import with_listing_attribute
from barhouse.operators.ranks import with_ranks
from barhouse.sources.storage import materialize

BASE_LEVEL = 100


def compute_industry_indices(
    facts: DataFrame, dim_instrument: DataFrame, listing: DataFrame
) -> DataFrame:
    """Compute an equal-weight index `level` per industry by compounding mean daily `growth`.

    Each stock's industry comes from the listing in effect on that day.
    """
    daily_growth = compute_stock_returns(facts).where(col("growth").isNotNull())
    daily_growth = materialize(
        daily_growth.select("instrument_key", "date_key", "growth"), "daily-growth"
    )
    constituents = with_listing_attribute(
        daily_growth, dim_instrument, listing, "industry"
    )
    by_industry_day = constituents.where(col("industry").isNotNull()).groupBy(
        "industry", "date_key"
    )
    industry_growth = by_industry_day.agg(
        count("*").alias("n_members"), avg("growth").alias("growth")
    )
    cumulative_growth = product("growth").over(
        Window.partitionBy("industry").orderBy("date_key")
    )
    return industry_growth.withColumn("level", BASE_LEVEL * cumulative_growth)


def build_momentum_portfolios(
    facts: DataFrame, n_portfolios: int = 5, signal_weeks: int = 4
) -> DataFrame:
    """Build weekly momentum portfolios, lowest past return first, with `growth` and `wealth`.

    A stock's signal is its growth over the `signal_weeks` ending the previous week. Positions are
    equally weighted and held for one week; a stock with no close that week has a zero return.
    `n_entered` counts holdings that were not in the portfolio the previous week.
    """
    closes = get_daily_closes(filter_stock_facts(facts))
    weekly = closes.groupBy(
        "instrument_key", week_monday(date_key_to_date("date_key")).alias("monday")
    )
    weekly = materialize(
        weekly.agg(max_by("close", "date_key").alias("close")), "weekly-closes"
    )
    holdings = weekly.select(
        "instrument_key",
        date_add("monday", 7).alias("week_monday"),
        (col("close") / _lead_by_weeks("close", "monday", -signal_weeks)).alias(
            "signal"
        ),
        coalesce(_lead_by_weeks("close", "monday", 1) / col("close"), lit(1.0)).alias(
            "ratio"
        ),
    )
    # There is one row per week, so this is small enough to broadcast.
    trading_weeks = broadcast(
        weekly.select(col("monday").alias("week_monday")).distinct()
    )
    holdings = holdings.where(col("signal").isNotNull()).join(
        trading_weeks, "week_monday"
    )
    ranked = with_ranks(holdings, ["week_monday"], ["signal", "instrument_key"])
    portfolio = expr(f"1 + {n_portfolios:d} * (rank - 1) div n_ranked").cast("int")
    is_retained = col("portfolio").eqNullSafe(
        _lead_by_weeks("portfolio", "week_monday", -1)
    )
    weekly_performance = (
        ranked.withColumn("portfolio", portfolio)
        .withColumn("entered", ~is_retained)
        .groupBy("week_monday", "portfolio")
        .agg(
            count("*").alias("n_stocks"),
            count_if("entered").alias("n_entered"),
            avg("ratio").alias("growth"),
        )
    )
    cumulative_growth = product("growth").over(
        Window.partitionBy("portfolio").orderBy("week_monday")
    )
    return weekly_performance.withColumn("wealth", cumulative_growth)


def _lead_by_weeks(value_col: str, week_start_col: str, n_weeks: int) -> Column:
    """Return the stock's `value_col` exactly `n_weeks` calendar weeks later, or null if missing."""
    week_window = Window.partitionBy("instrument_key").orderBy(
        unix_date(week_start_col)
    )
    return first(value_col).over(week_window.rangeBetween(7 * n_weeks, 7 * n_weeks))
