"""Market-wide analytics: top movers, breadth and beta against the home index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    lag,
    row_number,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from barhouse.markets import HOME_INDEX
from barhouse.operators.daily import (
    get_daily_closes,
    daily_window,
    lookback_window,
    filter_stock_facts,
    compute_stock_returns,
    with_returns,
)
from barhouse.operators.dimensions import get_attributes_by_key


def find_top_movers(
    facts: DataFrame, dim_instrument: DataFrame, n_movers: int = 10
) -> DataFrame:
    """Return each day's top `n_movers` gainers and losers. Each task emits only its local top N."""
    daily_return = col("daily_return")
    returns = compute_stock_returns(facts).where(daily_return != 0)
    returns = returns.withColumn(
        "direction", when(daily_return > 0, "up").otherwise("down")
    )
    rank_window = Window.partitionBy("date_key", "direction")
    rank_window = rank_window.orderBy(F.abs(daily_return).desc(), "instrument_key")
    return (
        returns.withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= n_movers)
        .join(get_attributes_by_key(dim_instrument, "symbol"), "instrument_key", "left")
        .select(
            "date_key",
            "direction",
            "rank",
            "instrument_key",
            "symbol",
            "close",
            daily_return,
        )
    )


def compute_market_breadth(facts: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, new highs and lows, and the advance-decline line."""
    close = col("close")
    previous_close = col("previous")
    lookback_cols = {
        "previous": lag(close).over(daily_window()),
        "highest": F.max(close).over(lookback_window()),
        "lowest": F.min(close).over(lookback_window()),
    }
    closes = get_daily_closes(filter_stock_facts(facts)).withColumns(lookback_cols)
    daily_counts = closes.groupBy("date_key").agg(
        count("*").alias("n_stocks"),
        count_if(close > previous_close).alias("advancers"),
        count_if(close < previous_close).alias("decliners"),
        count_if(close == previous_close).alias("unchanged"),
        count_if(close > col("highest")).alias("new_highs"),
        count_if(close < col("lowest")).alias("new_lows"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    ad_line = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("date_key")
    )
    return daily_counts.withColumn("ad_line", ad_line)


def compute_betas(
    facts: DataFrame,
    dim_instrument: DataFrame,
    index_symbol: str = HOME_INDEX,
    min_days: int = 20,
) -> DataFrame:
    """Fit an OLS regression of each stock's daily returns on those of `index_symbol`."""
    index_key = (
        dim_instrument.where(col("symbol") == index_symbol)
        .agg(F.min("instrument_key"))
        .scalar()
    )
    benchmark = with_returns(
        get_daily_closes(facts.where(col("instrument_key") == index_key))
    )
    benchmark = benchmark.select("date_key", col("daily_return").alias("index_return"))

    closes = get_daily_closes(
        facts, bool_or(col("instrument_type") == "stock").alias("is_stock")
    )
    is_stock = bool_or("is_stock").over(Window.partitionBy("instrument_key"))
    stock_returns = (
        with_returns(closes).withColumn("is_stock", is_stock).where("is_stock")
    )
    x = col("index_return")
    y = col("daily_return")
    # The benchmark has one row per day, so it is small enough to broadcast.
    paired_returns = stock_returns.join(broadcast(benchmark), "date_key").where(
        x.isNotNull() & y.isNotNull()
    )

    x_varies = F.max(x) > F.min(x)
    y_varies = F.max(y) > F.min(y)
    beta = when(x_varies, try_divide(covar_pop(x, y), var_pop(x)))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    regressions = paired_returns.groupBy("instrument_key").agg(
        count("*").alias("n_days"),
        beta.alias("beta"),
        (avg(y) - beta * avg(x)).alias("alpha"),
        when(x_varies & y_varies, correlation).alias("correlation"),
    )
    return regressions.where(col("n_days") >= min_days)
