"""Land recorded quote provider responses."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barhouse import schemas
from barhouse.functions.times import date_partition_columns
from barhouse.functions.values import first_matching_label
from barhouse.operators.bars import to_raw_bars
from barhouse.operators.frames import flatten_latest, has_cells
from barhouse.session import run_concurrently
from barhouse.sources import layouts, storage
from barhouse.sources.lake import read_canonical, write_canonical

log = logging.getLogger(__name__)


def land_answers(responses: DataFrame, path: str, run_date: date) -> DataFrame:
    """Write each symbol's latest valid response as CSV, partitioned by interval and day.

    Bars without a timestamp go to the `run_date` partition. Only partitions that receive bars are
    overwritten, so reruns are idempotent. Returns the responses with no bars, with `status` set to
    failed or empty. These overwrite no bars and are saved in the reports directory under `path`.
    """
    bars = (
        flatten_latest(responses).drop("bar_date").withColumnRenamed("ts", "bar_start")
    )
    raw_bars = to_raw_bars(bars, undated=run_date).withColumns(
        date_partition_columns("date_str")
    )
    status = first_matching_label(
        {"failed": col("series").isNull(), "empty": ~has_cells()}
    )
    failed_or_empty = responses.select(
        "frame_id", "requested", "bar_interval", status.alias("status")
    )
    failed_or_empty = failed_or_empty.where(col("status").isNotNull()).hint("rebalance")
    report_path = f"{path}/{layouts.REPORTS}/answers_without_bars/{run_date}"
    _, failed_or_empty = run_concurrently(
        responses.sparkSession,
        [
            lambda: write_canonical(
                raw_bars, path, schemas.INTERVAL_PARTITION, "overwrite"
            ),
            lambda: storage.save_parquet(failed_or_empty, report_path, "overwrite"),
        ],
    )
    if counts := dict(failed_or_empty.groupBy("status").count().collect()):
        log.warning("some answers gave no bars; by status: %s", counts)
    return failed_or_empty


def read_provider_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the bars written by `land_answers`, in the raw schema plus `bar_interval`."""
    bars = read_canonical(spark, path, schemas.INTERVAL_PARTITION)
    return bars.select("bar_interval", *schemas.RAW.names)
