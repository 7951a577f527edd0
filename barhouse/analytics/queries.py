"""Entry points that run the analytics queries against the snapshot directory `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics import (
    correlation,
    currencies,
    intraday,
    macd,
    market,
    neighbours,
    portfolios,
    prices,
    sketches,
    volumes,
)
from barhouse.sources.snapshot import Snapshot
from barhouse.sources.storage import materialize


def weekly_monthly_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly and monthly bars for each instrument."""
    tables = Snapshot(spark, sf_dir)
    return prices.build_period_bars(tables["fact_market_data"], tables["dim_date"])


def filled_daily_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all instruments' closes on a shared calendar, forward-filling days without bars."""
    tables = Snapshot(spark, sf_dir)
    return prices.forward_fill_closes(tables["fact_market_data"], tables["dim_date"])


def split_adjusted_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return split-adjusted daily closes for each stock."""
    return prices.adjust_for_splits(Snapshot(spark, sf_dir)["fact_market_data"])


def daily_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily simple, log and cumulative returns for each instrument."""
    return prices.compute_return_history(Snapshot(spark, sf_dir)["fact_market_data"])


def max_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each instrument's maximum drawdown and recovery date."""
    return prices.compute_max_drawdowns(Snapshot(spark, sf_dir)["fact_market_data"])


def top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    tables = Snapshot(spark, sf_dir)
    return market.find_top_movers(tables["fact_market_data"], tables["dim_instrument"])


def market_breadth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily advancers, decliners, new highs and lows, and the advance-decline line."""
    return market.compute_market_breadth(Snapshot(spark, sf_dir)["fact_market_data"])


def stock_beta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stock's beta against the home index."""
    tables = Snapshot(spark, sf_dir)
    return market.compute_betas(tables["fact_market_data"], tables["dim_instrument"])


def volume_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up volume by instrument type, market and month, with subtotals and a grand total."""
    return volumes.rollup_by_market(*Snapshot(spark, sf_dir).star())


def turnover_by_listed_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily stock turnover by point-in-time listing segment."""
    tables = Snapshot(spark, sf_dir)
    facts = tables["fact_market_data"]
    dim_instrument = tables["dim_instrument"]
    return volumes.compute_segment_turnover(
        facts, dim_instrument, tables["exchange_listing"]
    )


def intraday_volume_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each instrument's intraday volume distribution in 30-minute buckets."""
    return volumes.compute_intraday_profile(Snapshot(spark, sf_dir)["fact_market_data"])


def volume_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days when an instrument's volume exceeded three times its trailing median."""
    return volumes.find_volume_spikes(Snapshot(spark, sf_dir)["fact_market_data"])


def moving_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute SMAs, Bollinger Bands and the trailing one-hour range at each minute close."""
    return intraday.compute_moving_averages(Snapshot(spark, sf_dir)["fact_market_data"])


def realized_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each instrument's daily realized volatility from its intraday bars."""
    return intraday.compute_daily_volatility(
        Snapshot(spark, sf_dir)["fact_market_data"]
    )


def running_vwap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the day's cumulative volume and VWAP at each trade."""
    return intraday.compute_running_vwap(Snapshot(spark, sf_dir)["quote_ticks"])


def ema_macd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD at each minute close."""
    return macd.macd(Snapshot(spark, sf_dir)["fact_market_data"])


def stock_ticks_in_usd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each stock tick to USD using the exchange rate as of its timestamp."""
    return currencies.convert_trades_to_usd(Snapshot(spark, sf_dir)["quote_ticks"])


def fx_cross_rate_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each day's quoted cross rates with the rates implied through USD."""
    return currencies.compute_cross_rate_gaps(Snapshot(spark, sf_dir)["quote_ticks"])


def fx_conversion_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each quoted currency's USD rate via its shortest conversion path."""
    return currencies.compute_usd_rates(Snapshot(spark, sf_dir)["quote_ticks"])


def industry_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns within each industry."""
    tables = Snapshot(spark, sf_dir)
    facts = tables["fact_market_data"]
    dim_instrument = tables["dim_instrument"]
    return correlation.compute_industry_correlations(
        facts, dim_instrument, tables["exchange_listing"]
    )


def industry_peers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each stock's top five industry peers by daily return correlation."""
    tables = Snapshot(spark, sf_dir)
    facts = tables["fact_market_data"]
    dim_instrument = tables["dim_instrument"]
    return correlation.find_most_correlated_peers(
        facts, dim_instrument, tables["exchange_listing"]
    )


def industry_indices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute chain-linked, equal-weight daily industry indices from point-in-time constituents."""
    tables = Snapshot(spark, sf_dir)
    facts = tables["fact_market_data"]
    dim_instrument = tables["dim_instrument"]
    return portfolios.compute_industry_indices(
        facts, dim_instrument, tables["exchange_listing"]
    )


def momentum_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest five momentum portfolios, rebalanced weekly on trailing four-week returns."""
    return portfolios.build_momentum_portfolios(
        Snapshot(spark, sf_dir)["fact_market_data"]
    )


def comovement_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group stocks into connected components linked by strongly correlated returns."""
    return correlation.find_correlated_groups(
        Snapshot(spark, sf_dir)["fact_market_data"]
    )


def approx_similar_stocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each stock's five approximate nearest neighbours by daily return similarity."""
    return neighbours.find_nearest_stocks(Snapshot(spark, sf_dir)["fact_market_data"])


def approx_active_symbols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the feed's distinct symbol count per hour, day and week from stored sketches."""
    hourly_sketches = sketches.build_hourly_symbol_sketches(
        Snapshot(spark, sf_dir)["quote_ticks"]
    )
    return sketches.estimate_active_symbols(
        materialize(hourly_sketches, "symbol-sketches")
    )


def approx_trade_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate trade value quantiles for each symbol."""
    return sketches.estimate_trade_value_quantiles(
        Snapshot(spark, sf_dir)["quote_ticks"]
    )


def approx_busiest_symbols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: symbols that account for roughly 1% or more of a day's messages."""
    return sketches.find_frequent_symbols(Snapshot(spark, sf_dir)["quote_ticks"])
