"""Replay a recorded table as a stream to reproduce the output of a live job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from barhouse.functions.times import epoch_seconds
from barhouse.session import PARTITION_DISCOVERY_SETTINGS, default_settings
from barhouse.sources import storage

N_BATCHES = 3


def assign_batch_number(
    df: DataFrame, arrival_time: Column, n_deliveries: int = N_BATCHES
) -> Column:
    """Return a batch number column that splits `df` into roughly equal batches by arrival time."""
    arrival_seconds = epoch_seconds(arrival_time)
    percentiles = [i / n_deliveries for i in range(1, n_deliveries + 1)]
    upper_bounds = (
        df.agg(percentile_approx(arrival_seconds, percentiles, 100)).first()[0] or []
    )
    return sum(
        ((arrival_seconds > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )


class ReplaySource:
    """A source that replays a table in batches. `stream` reads the batches published so far."""

    def __init__(
        self, df: DataFrame, arrival_time: Column, n_deliveries: int = N_BATCHES
    ) -> None:
        self._spark = df.sparkSession
        temp_dir = storage.create_temp_dir(self._spark, "feed")
        self._waiting = f"{temp_dir}/waiting"
        self._inbox = f"{temp_dir}/inbox"
        batched_df = df.withColumn(
            "delivery", assign_batch_number(df, arrival_time, n_deliveries)
        )
        batched_df.write.partitionBy("delivery").parquet(self._waiting)
        storage.make_dirs(self._spark, self._inbox)
        reader = self._spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._inbox)

    def deliver(self, batch_number: int) -> None:
        """Publish a staged batch, if it exists, to the stream's input directory."""
        staged_path = f"{self._waiting}/delivery={batch_number}"
        if storage.exists(self._spark, staged_path):
            storage.publish(self._spark, staged_path, f"{self._inbox}/{batch_number}")


def replay_batches(
    spark: SparkSession,
    start: Callable[[], StreamingQuery],
    *publishers: Callable[[int], None],
    n_deliveries: int = N_BATCHES,
) -> None:
    """Publish each batch, then resume the stream from its checkpoint and await termination."""
    with default_settings(spark, PARTITION_DISCOVERY_SETTINGS):
        for batch_number in range(n_deliveries):
            for publish_batch in publishers:
                publish_batch(batch_number)
            start().awaitTermination()
