"""Streams that fill the lake and the warehouse as data arrives, instead of once a week."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from barhouse.functions.times import date_partition_columns, leading_date
from barhouse.operators.bars import to_raw_bars
from barhouse.operators.facts import bar_counts, build_facts
from barhouse.operators.frames import flatten
from barhouse.plans.load import add_instruments, extend_dimensions
from barhouse.schemas import INTERVAL_PARTITION, RAW
from barhouse.sources import lake, layouts, storage
from barhouse.sources.landed import LandedFiles
from barhouse.sources.lines import read_lines
from barhouse.sources.warehouse import Warehouse
from barhouse.streaming.runner import StreamRun

# By default, Spark skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def land_frames(frames: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append bars from provider downloads as CSV, partitioned by interval and day.

    Rows with a null close are dropped. Spark's file sink logs each batch's files, so readers of
    `path` see every bar exactly once.
    """
    bars = (
        flatten(frames)
        .where(col("close").isNotNull())
        .withColumnRenamed("ts", "bar_start")
    )
    raw_bars = to_raw_bars(bars).withColumns(date_partition_columns("bar_date"))
    writer = raw_bars.select(
        *layouts.file_columns(), *INTERVAL_PARTITION
    ).writeStream.format("csv")
    writer = writer.options(path=path, **lake.WRITE_OPTIONS).partitionBy(
        *INTERVAL_PARTITION
    )
    return run.start(writer)


def read_landed_frames(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `land_frames` in the raw schema, plus `bar_interval`."""
    # For file sink output, Spark's header check would also expect the partition columns.
    bars = lake.read_canonical(spark, path, INTERVAL_PARTITION, check_headers=False)
    return bars.select("bar_interval", *RAW.names)


def load_arriving_files(
    area: str,
    warehouse: Warehouse,
    run: StreamRun,
    clock: Callable[[], datetime] = datetime.now,
    max_batch_bytes: int = 2**40,
    rule: layouts.PathRule = layouts.UPLOAD_PATH_RULE,
) -> StreamingQuery:
    """Append facts from each data file under `area` exactly once, including late-arriving files.

    A symbol's instrument types can arrive in any order, so records are joined on symbol alone and
    keep the instrument type of their lake root.
    """
    spark = warehouse.spark

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with storage.temporary_work():
            files = LandedFiles.arrived(area, lines, rule)
            bars = storage.materialize(files.raw_bars(), "parsed-bars")
            extend_dimensions(bar_counts(bars), warehouse)
            min_key = F.min("instrument_key").alias("instrument_key")
            symbol_keys = warehouse.dim_instrument.read().groupBy("symbol").agg(min_key)
            facts = build_facts(
                bars, symbol_keys, warehouse.dim_date.read(), clock(), match=["symbol"]
            )
            warehouse.facts.append_once(facts, token=f"{query_id}-{batch_id}")

    storage.make_dirs(spark, area)
    warehouse.create()
    read_options = {
        "maxFileAge": UNLIMITED_FILE_AGE,
        "maxBytesPerTrigger": max_batch_bytes,
    }
    return run.for_each_batch(
        read_lines(spark.readStream.options(**read_options), area), load_batch
    )


def add_arriving_instruments(
    raw_bars: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Add each new instrument to the dimension when its first bar with a valid date arrives.

    Known instruments are looked up in the dimension, so the stream is stateless and idempotent.
    """
    instruments = raw_bars.where(leading_date("date_str").isNotNull()).select(
        "symbol", "instrument_type"
    )
    return run.for_each_batch(
        instruments, lambda batch_df, _: add_instruments(batch_df, warehouse)
    )
