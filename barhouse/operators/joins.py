"""Join a large table to a lookup table when the join key may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from barhouse.sources.storage import fits_broadcast

N_SALTS = 16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-resistant inner, left, semi or anti join.

    A lookup within the session's broadcast threshold is broadcast to avoid a shuffle. A larger one
    is replicated per salt value, and `df` is salted with a hash of its `spread_by` column. No
    downstream step can rely on that partitioning, so Spark also remains free to split any partition
    that is still too large.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    salted = df.withColumn("salt", pmod(F.hash(spread_by), lit(N_SALTS)))
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(N_SALTS - 1)))
    )
    return salted.join(replicated_lookup, [*on, "salt"], how).drop("salt")
