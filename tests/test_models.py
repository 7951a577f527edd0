"""Tests for the models: out-of-sample accuracy, look-ahead bias and brute-force comparisons."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from barhouse import schemas
from barhouse.functions.sql import STOCK_CLOSES
from barhouse.models.anomalies import score_bars
from barhouse.models.factors import compute_factor_exposures
from barhouse.models.forecasts import forecast_large_moves, forecast_volumes
from barhouse.models.queries import FIRST_TEST_DAY
from barhouse.models.styles import DAY_PARTS, cluster_by_style
from barhouse.sources.snapshot import Snapshot
from tests.building import TYPED_RAW, at, make_fact, make_dataframe, make_raw_bar
from tests.comparing import assert_same_rows, query_snapshot


def test_volume_forecasts_beat_previous_day_baseline(sample):
    backtest = forecast_volumes(sample["fact_market_data"], FIRST_TEST_DAY)
    statement = """
        SELECT instrument_key, date_key, ln(sum(volume)) AS today,
               lag(today) OVER (PARTITION BY instrument_key ORDER BY date_key) AS yesterday
        FROM fact_market_data WHERE instrument_type = 'stock' AND volume > 0
        GROUP BY instrument_key, date_key QUALIFY date_key >= 20241202 AND yesterday IS NOT NULL
    """
    assert_same_rows(
        backtest.forecasts.drop("prediction"), query_snapshot(sample.folder, statement)
    )
    errors = [row.prediction - row.log_volume for row in backtest.forecasts.collect()]
    assert backtest.model_error == pytest.approx(np.mean(np.square(errors)))
    assert backtest.model_error <= 0.95 * backtest.baseline_error


def test_large_move_probabilities_beat_base_rate(sample):
    backtest = forecast_large_moves(sample["fact_market_data"], FIRST_TEST_DAY)
    statement = f"""
        WITH {STOCK_CLOSES}
        SELECT instrument_key, date_key, close / previous NOT BETWEEN 0.98 AND 1.02
        FROM closes WHERE previous IS NOT NULL AND date_key >= 20241202
    """
    assert_same_rows(
        backtest.forecasts.drop("probability"), query_snapshot(sample.folder, statement)
    )
    assert all(0 <= row.probability <= 1 for row in backtest.forecasts.collect())
    assert backtest.model_error < backtest.baseline_error


@pytest.mark.parametrize("forecast", [forecast_volumes, forecast_large_moves])
def test_forecasts_have_no_look_ahead_bias(sample, forecast):
    facts = sample["fact_market_data"]
    cutoff = 20241210
    factor = when(col("date_key") >= cutoff, 3).otherwise(1)
    perturbed_facts = facts.withColumns(
        {name: col(name) * factor for name in ("close", "volume")}
    )

    def forecast_through_cutoff(df):
        result = forecast(df, FIRST_TEST_DAY).forecasts.where(col("date_key") <= cutoff)
        return result.select("instrument_key", "date_key", result.columns[-1])

    assert_same_rows(
        forecast_through_cutoff(perturbed_facts), forecast_through_cutoff(facts)
    )


def test_style_clusters_are_compact_and_assign_stocks_to_nearest_centroid(sample):
    result = cluster_by_style(sample["fact_market_data"])
    statement = """
        SELECT instrument_key, sum(if(hour(datetime) < 11, volume, 0)) / sum(volume),
               sum(if(hour(datetime) IN (11, 12, 13), volume, 0)) / sum(volume),
               sum(if(hour(datetime) >= 14, volume, 0)) / sum(volume)
        FROM fact_market_data
        WHERE instrument_type = 'stock' AND volume > 0 AND datetime IS NOT NULL
        GROUP BY instrument_key
    """
    assert_same_rows(result.drop("cluster"), query_snapshot(sample.folder, statement))
    stocks = result.toPandas()
    points = stocks[list(DAY_PARTS)].to_numpy()
    centroids = np.array(
        [points[stocks.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == stocks.cluster).mean() >= 0.98
    assert (
        distances.min(axis=1).sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("n_styles", [1, 2, 3])
def test_rare_styles_form_separate_clusters(spark, n_styles):
    hours = 60 * ["09"] + ["12", "15"][: n_styles - 1]
    facts = [make_fact(key, f"2025-01-06 {hour}:00") for key, hour in enumerate(hours)]
    clusters = (
        cluster_by_style(make_dataframe(spark, schemas.FACTS, facts))
        .select("cluster")
        .distinct()
    )
    assert clusters.count() == n_styles


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_factor_exposures_match_numpy_svd(spark, request, tables):
    folder = request.getfixturevalue(tables)
    statement = (
        f"WITH {STOCK_CLOSES} SELECT instrument_key, date_key, daily_return FROM closes"
    )
    returns = pd.DataFrame(query_snapshot(folder, statement)).dropna()
    matrix = returns.pivot(index=0, columns=1, values=2).clip(-0.1, 0.1).fillna(0)
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    result = compute_factor_exposures(
        Snapshot(spark, folder)["fact_market_data"]
    ).toPandas()
    for i in range(3):
        actual = result[result.factor == i + 1].sort_values("instrument_key")
        expected = left_vectors[:, i] * singular_values[i]
        assert list(actual.instrument_key) == list(matrix.index)
        assert np.allclose(
            actual.exposure, expected * np.sign(expected @ actual.exposure)
        )
        assert np.allclose(
            actual.explained_share, singular_values[i] ** 2 / (singular_values**2).sum()
        )


def test_detects_injected_anomalies_without_false_positives(spark):
    rng = random.Random(7)

    def make_noisy_bar(symbol, minute, base_price, volume=1_000):
        close = base_price * rng.gauss(1, 0.004)
        prices = {
            "open": close,
            "close": close,
            "high": close * 1.001,
            "low": close * 0.999,
        }
        time = at("2025-01-06 09:00") + timedelta(
            days=minute // 100, minutes=minute % 100
        )
        noisy_volume = int(volume * rng.lognormvariate(0, 0.6))
        return make_raw_bar(symbol, str(time), volume=noisy_volume, **prices)

    normal = [make_noisy_bar("1.T", minute, 5_000) for minute in range(300)]
    stock_split = [
        make_noisy_bar("2.T", minute, 40 if minute < 200 else 20)
        for minute in range(300)
    ]
    illiquid = [make_noisy_bar("3.T", minute, 700) for minute in range(0, 500, 100)]
    unscorable = [make_noisy_bar(None, 1, 10), make_noisy_bar("1.T", 1, -1, volume=0)]
    # These anomalies are synthetic and pass every rule-based check.
    anomalies = [
        make_noisy_bar("1.T", 5, 500_000),
        make_noisy_bar("2.T", 250, 2),
        make_noisy_bar("3.T", 600, 70_000),
    ]
    anomalies.append(make_noisy_bar("1.T", 6, 5_000, volume=10**7))
    scored = score_bars(
        make_dataframe(
            spark, TYPED_RAW, normal + stock_split + illiquid + unscorable + anomalies
        )
    )
    assert scored.count() == 611 and scored.where("score IS NULL").count() == 2
    anomaly_types = ["price", "price", "price", "volume"]
    expected = [
        (bar["close"], anomaly_type)
        for bar, anomaly_type in zip(anomalies, anomaly_types)
    ]
    assert_same_rows(scored.where("is_anomaly").select("close", "suspect"), expected)
