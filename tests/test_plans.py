"""Tests for the physical plan properties that let jobs scale to large and skewed tables."""

import re

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from barhouse.analytics import queries as analytics
from barhouse.operators.facts import build_facts
from barhouse.operators.joins import join_lookup
from barhouse.plans import queries as jobs
from barhouse.plans import sql
from barhouse.plans.load import filter_to_load_week
from barhouse.sources import queries as sources
from tests.building import LOAD_TIME, RUN_DATE
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_build_facts_pushes_down_filters_and_avoids_shuffles(sample, plan_of):
    bars = filter_to_load_week(sample.raw_bars(), RUN_DATE)
    plan = plan_of(
        build_facts(bars, sample["dim_instrument"], sample["dim_date"], LOAD_TIME)
    )
    assert count_shuffles(plan) == 0
    assert (
        plan.count(
            "GreaterThanOrEqual(date_str,2025-01-06), LessThan(date_str,2025-01-11)"
        )
        == 3
    )


def test_fetch_bars_pushes_down_date_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(sources.fetch_bars(spark, sample_dir))
    assert "LessThan(ts,2025-01-14T00:00)" in plan and "received_at" not in plan
    assert count_shuffles(plan) == 2


def test_daily_returns_aggregates_before_window(spark, sample_dir, plan_of):
    plan = plan_of(analytics.daily_returns(spark, sample_dir))
    assert (
        "struct<date_key:int,instrument_key:bigint,datetime:timestamp_ntz,close:double>"
        in plan
    )
    assert plan.index("partial_max") < plan.index(") Exchange") < plan.index(") Window")
    assert count_shuffles(plan) == 2


def test_top_movers_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        analytics.top_movers(spark, sample_dir)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(without_broadcasts, how):
    df = without_broadcasts.range(200).withColumn("key", nullif(col("id") % 5, lit(4)))
    lookup = without_broadcasts.sql(
        "VALUES (0, 'a'), (0, 'b'), (1, 'c'), (NULL, 'd') t(key, name)"
    )
    assert_same_rows(
        join_lookup(df, lookup, ["key"], "id", how), df.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(without_broadcasts, plan_of):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000)
    df = without_broadcasts.range(30_000).withColumn("key", key)
    joined = join_lookup(df, without_broadcasts.range(1_000).toDF("key"), ["key"], "id")
    rows_per_task = (
        joined.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert "Broadcast" not in plan_of(joined)
    assert max(n_rows for _, n_rows in rows_per_task.collect()) < 30_000 / 4


def test_weekly_run_matches_sql_without_broadcasting_instruments(
    without_broadcasts, awkward_dir
):
    result = jobs.provider_to_warehouse(without_broadcasts, awkward_dir)
    assert_matches_sql(result, awkward_dir, sql.PROVIDER_TO_WAREHOUSE)
