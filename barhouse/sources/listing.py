"""External instrument lists: the exchange listing and caller-supplied symbols."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from barhouse import schemas
from barhouse.markets import DEFAULT_SYMBOLS

# Column headers in the exchange's file of listed securities.
LISTING_HEADERS = {
    "code": "コード",
    "name": "銘柄名",
    "segment": "市場・商品区分",
    "industry": "33業種区分",
}
REQUIRED_HEADERS = (LISTING_HEADERS["code"], LISTING_HEADERS["segment"])


def read_listing_csv(spark: SparkSession, path: str, snapshot_date: date) -> DataFrame:
    """Read a snapshot of the exchange's listed securities from a UTF-8 CSV file."""
    raw_listing = spark.read.options(header=True, escape='"', nullValue="-").csv(path)
    missing = [
        header for header in REQUIRED_HEADERS if header not in raw_listing.columns
    ]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    columns = {
        name: (
            raw_listing[header]
            if header in raw_listing.columns
            else lit(None).cast("string")
        )
        for name, header in LISTING_HEADERS.items()
    }
    listing = raw_listing.withColumns(columns | {"snapshot_date": lit(snapshot_date)})
    return listing.where(col("code").isNotNull()).select(*schemas.LISTING.names)


def create_symbols_df(spark: SparkSession, symbols: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single `symbol` column from a list of symbols."""
    if isinstance(symbols, str):
        raise TypeError("give a list of symbols, not a single text")
    symbol_array = lit(list(symbols)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(symbol_array).alias("symbol"))


def build_watchlist(
    spark: SparkSession, instrument_type: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Build a watchlist of one type from `symbols` (even if empty), or the defaults if None."""
    selected_symbols = DEFAULT_SYMBOLS[instrument_type] if symbols is None else symbols
    return create_symbols_df(spark, selected_symbols).withColumn(
        "instrument_type", lit(instrument_type)
    )


def build_default_watchlist(spark: SparkSession) -> DataFrame:
    """Build a watchlist of the default currency pairs and indices."""
    return build_watchlist(spark, "forex").union(build_watchlist(spark, "index"))
