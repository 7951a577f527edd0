"""Next-day stock forecasts, using only lagged features and a chronological train/test split."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lag, least, lit

from barhouse.functions.times import date_key
from barhouse.operators.daily import (
    INSTRUMENT_DATE_KEY,
    compute_daily_volumes,
    daily_window,
    lookback_window,
    filter_stock_facts,
    compute_stock_returns,
)
from barhouse.sources.storage import materialize

log = logging.getLogger(__name__)

# A ratio of close to previous close outside this range counts as a large move.
QUIET_BAND = (0.98, 1.02)
# Cap on absolute returns: larger moves are splits or bad prints and add no volatility signal.
MAX_MOVE = 0.08
# Smoothing prior for stocks with little history: a pseudo-count of days and their absolute return.
PRIOR_DAYS, PRIOR_MOVE = 3, 0.015


@dataclass(frozen=True)
class Backtest:
    """Test-set forecasts, with the mean squared error of the model and of a baseline."""

    forecasts: DataFrame
    model_error: float | None
    baseline_error: float | None


def forecast_volumes(facts: DataFrame, first_test_day: date) -> Backtest:
    """Forecast log volume as the previous day's value plus a learned mean-reversion term.

    The baseline predicts the previous day's volume.
    """
    daily_volumes = compute_daily_volumes(filter_stock_facts(facts)).withColumn(
        "log_volume", F.log("volume")
    )
    previous = col("previous_log_volume")
    reversion_features = [
        avg("log_volume").over(lookback_window(lookback)) - previous
        for lookback in (3, 10, None)
    ]
    dataset = daily_volumes.withColumn(
        "previous_log_volume", lag("log_volume").over(daily_window())
    )
    dataset = dataset.withColumns(
        {"features": array(*reversion_features), "label": col("log_volume") - previous}
    )
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=0.01)
    predictions, _ = _fit_and_predict(
        estimator, dataset.where(previous.isNotNull()), first_test_day
    )
    forecasts = predictions.select(
        *INSTRUMENT_DATE_KEY,
        "log_volume",
        previous,
        (previous + col("prediction")).alias("prediction"),
    )
    return _evaluate_forecasts(
        "volume", forecasts, col("log_volume"), col("prediction"), previous
    )


def forecast_large_moves(facts: DataFrame, first_test_day: date) -> Backtest:
    """Predict the probability of a large move by logistic regression on recent absolute returns.

    The baseline predicts the base rate of large moves in the training set.
    """
    returns = compute_stock_returns(facts).where(col("growth").isNotNull())
    abs_return = least(F.abs("daily_return"), lit(MAX_MOVE))

    def log_smoothed_abs_return(lookback: int | None) -> Column:
        abs_return_sum = coalesce(
            F.sum(abs_return).over(lookback_window(lookback)), lit(0.0)
        )
        n_days = count(abs_return).over(lookback_window(lookback))
        return F.log((abs_return_sum + PRIOR_DAYS * PRIOR_MOVE) / (n_days + PRIOR_DAYS))

    is_large_move = ~col("growth").between(*QUIET_BAND)
    dataset = returns.select(
        *INSTRUMENT_DATE_KEY,
        is_large_move.alias("large_move"),
        is_large_move.cast("double").alias("label"),
        array(*map(log_smoothed_abs_return, (5, 20, None))).alias("features"),
    )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-4)
    predictions, base_rate = _fit_and_predict(estimator, dataset, first_test_day)
    forecasts = predictions.select(
        *INSTRUMENT_DATE_KEY, "large_move", col("prediction").alias("probability")
    )
    actual = col("large_move").cast("double")
    return _evaluate_forecasts(
        "large move", forecasts, actual, col("probability"), lit(base_rate)
    )


def _fit_and_predict(
    estimator: Estimator, dataset: DataFrame, first_test_day: date
) -> tuple[DataFrame, float]:
    """Fit the estimator and return the test set with a `prediction`, plus the mean training label.

    Falls back to predicting that mean if the training labels are constant, or 0 if there are none.
    """
    dataset = materialize(dataset, "examples").withColumn(
        "features", array_to_vector("features")
    )
    is_test = col("date_key") >= date_key(lit(first_test_day))
    train_df = dataset.where(~is_test)
    test_df = dataset.where(is_test)
    mean_label, has_variance = train_df.agg(
        avg("label"), F.min("label") < F.max("label")
    ).first()
    if not has_variance:
        return (
            test_df.withColumn("prediction", lit(mean_label or 0.0)),
            mean_label or 0.0,
        )
    return estimator.fit(train_df).transform(test_df), mean_label


def _evaluate_forecasts(
    target_name: str,
    forecasts: DataFrame,
    actual: Column,
    prediction: Column,
    baseline: Column,
) -> Backtest:
    errors = forecasts.agg(
        avg((prediction - actual) ** 2), avg((baseline - actual) ** 2)
    ).first()
    log.info(
        "%s forecast: mean squared error %s, against %s for the baseline",
        target_name,
        *errors,
    )
    return Backtest(forecasts, *errors)
