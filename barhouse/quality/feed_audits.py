"""Data quality reports for the provider's tick feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

DELAY_SECONDS = {"n_over_minute": 60, "n_over_hour": 3_600, "n_over_day": 86_400}


def profile_arrival_delays(ticks: DataFrame) -> DataFrame:
    """Return daily counts of early and late messages, and the maximum delay in seconds.

    Shows how far back streaming jobs must update their tables. Redelivered messages are included.
    """
    delay = (col("received_at") - col("ts")).cast("decimal(18,6)")
    return ticks.groupBy(to_date("ts").alias("feed_date")).agg(
        count("*").alias("n_messages"),
        count_if(delay < 0).alias("n_early"),
        *(
            count_if(delay > seconds).alias(name)
            for name, seconds in DELAY_SECONDS.items()
        ),
        F.max(delay).cast("double").alias("max_delay"),
    )
