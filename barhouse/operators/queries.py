"""Resampling and cleaning queries on the snapshot directory `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from barhouse.operators.bars import deduplicate, resample
from barhouse.operators.clocks import with_utc_times
from barhouse.operators.ticks import build_bars_at_all_intervals
from barhouse.sources.snapshot import Snapshot
from barhouse.sources.storage import create_temp_dir
from barhouse.sources.warehouse import PartitionedTable


def resample_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample all ticks to one-minute, five-minute, hourly and daily bars."""
    return build_bars_at_all_intervals(Snapshot(spark, sf_dir)["quote_ticks"])


def resample_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the lake's minute bars to five-minute and hourly bars."""
    return resample(Snapshot(spark, sf_dir).raw_bars())


def dedupe_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate bars, write them partitioned by instrument type and date, and read them back."""
    bars = deduplicate(Snapshot(spark, sf_dir).raw_bars())
    bars = bars.withColumn("bar_date", to_date("datetime"))
    partition_cols = ("instrument_type", "bar_date")
    table = PartitionedTable(
        spark, create_temp_dir(spark, "clean"), "bars", bars.schema, partition_cols
    )
    table.write(bars)
    return table.read().drop("bar_date")


def bar_times_to_utc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw bar's original timestamp, UTC offset and UTC timestamp."""
    raw_bars = Snapshot(spark, sf_dir).raw_bars()
    return with_utc_times(raw_bars.select("instrument_type", "symbol", "datetime_str"))
