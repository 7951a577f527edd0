"""A snapshot folder: one Parquet table each for the feeds, the lake and the warehouse.

The `queries` modules run the library's jobs on such a folder. They only read it: a job that writes
gets a new lake, or a working copy of the warehouse, in the cluster's shared folder.
"""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barhouse import schemas
from barhouse.markets import WEEKLY_MARKETS, Market
from barhouse.session import run_concurrently
from barhouse.sources import catalog, storage
from barhouse.sources.archive import unpack_files
from barhouse.sources.lake import Lake, LakeRoot
from barhouse.sources.landed import LandedFiles
from barhouse.sources.warehouse import Warehouse

TABLES = {
    "quote_ticks": schemas.TICKS,
    "provider_frames": schemas.FRAMES,
    "exchange_listing": schemas.LISTING,
    "watchlist": schemas.WATCHLIST,
    "market_holidays": schemas.HOLIDAYS,
    "raw_stock_data": schemas.RAW,
    "raw_forex_data": schemas.RAW,
    "raw_index_data": schemas.RAW,
    "lake_files": schemas.FILE_ARCHIVE,
    "dim_date": schemas.DIM_DATE,
    "dim_instrument": schemas.DIM_INSTRUMENT,
    "fact_market_data": schemas.FACTS,
}

# Default run date and load time for the snapshot queries.
RUN_DATE = date(2025, 1, 15)
LOAD_TIME = datetime(2025, 1, 15, 14, 40)


@dataclass(frozen=True)
class Snapshot:
    """Reader for the tables in `folder`, accessed by name: `snapshot["quote_ticks"]`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def raw_bars(self, *markets: Market) -> DataFrame:
        """Union the raw tables of `markets` (all three by default), adding `instrument_type`."""
        market_dfs = (
            self[market.raw_table].withColumn(
                "instrument_type", lit(market.instrument_type)
            )
            for market in markets or WEEKLY_MARKETS
        )
        return reduce(DataFrame.unionByName, market_dfs)

    def star(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the fact table, the instrument dimension and the date dimension."""
        return self["fact_market_data"], self["dim_instrument"], self["dim_date"]

    def new_lake(self) -> Lake:
        """Create an empty lake with its own database for the raw tables."""
        lake_dir = storage.create_temp_dir(self.spark, "lake")
        return Lake(self.spark, lake_dir, catalog.create_temp_database(self.spark))

    def root_copy(self, market: Market, lake: Lake | None = None) -> LakeRoot:
        """Copy a market's raw table into `lake`, or a new lake, as CSV partitioned by day."""
        root = (lake or self.new_lake()).root(market)
        root.write_filed(self[market.raw_table], "append")
        return root

    def landed_files(self) -> LandedFiles:
        """Unpack the archived lake files into a new directory and index them."""
        lake_dir = storage.create_temp_dir(self.spark, "lake")
        rejected_files = unpack_files(self["lake_files"], lake_dir)
        return LandedFiles.under(self.spark, lake_dir, refused=rejected_files)

    def new_warehouse(
        self, *table_names: str, database: str | None = None
    ) -> Warehouse:
        """Create a warehouse containing only copies of the named tables."""
        warehouse = Warehouse(
            self.spark, storage.create_temp_dir(self.spark, "warehouse"), database
        )
        writers = {
            warehouse.dim_date.name: warehouse.dim_date.append,
            warehouse.dim_instrument.name: warehouse.dim_instrument.append,
            warehouse.facts.name: partial(warehouse.facts.write, mode="append"),
        }
        run_concurrently(
            self.spark, (partial(writers[name], self[name]) for name in table_names)
        )
        return warehouse

    def warehouse_copy(self, database: str | None = None) -> Warehouse:
        """Create a working copy of the full star schema."""
        table_names = ("fact_market_data", "dim_date", "dim_instrument")
        return self.new_warehouse(*table_names, database=database)
