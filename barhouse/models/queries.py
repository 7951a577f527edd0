"""Queries that train and apply the models on the snapshot directory `sf_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barhouse.models import anomalies, factors, forecasts, styles
from barhouse.sources.snapshot import Snapshot

FIRST_TEST_DAY = date(2024, 12, 2)


def volume_forecast(
    spark: SparkSession, sf_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return each stock's predicted and actual log volume for the test period."""
    facts = Snapshot(spark, sf_dir)["fact_market_data"]
    return forecasts.forecast_volumes(facts, first_test_day).forecasts


def large_move_classifier(
    spark: SparkSession, sf_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Return the predicted probability of a move over 2% and the actual outcome per test day."""
    facts = Snapshot(spark, sf_dir)["fact_market_data"]
    return forecasts.forecast_large_moves(facts, first_test_day).forecasts


def trading_style_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster stocks into three trading styles by their intraday volume shares."""
    return styles.cluster_by_style(Snapshot(spark, sf_dir)["fact_market_data"])


def return_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stock's exposure to the top three common factors in daily returns."""
    return factors.compute_factor_exposures(Snapshot(spark, sf_dir)["fact_market_data"])


def bar_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every raw bar with anomaly scores for its price, range and volume."""
    return anomalies.score_bars(Snapshot(spark, sf_dir).raw_bars())
