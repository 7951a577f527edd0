"""Upkeep of the warehouse: repairing dimensions and facts, and refreshing the daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, dayofmonth, lit, month, year

from barhouse import schemas
from barhouse.functions.times import folder_date, date_key_to_date, is_date_key_in_range
from barhouse.markets import HOME_EXCHANGE
from barhouse.operators import dimensions
from barhouse.operators.daily import daily_bars
from barhouse.operators.history import merge_scd2_history
from barhouse.operators.joins import join_lookup
from barhouse.sources import storage
from barhouse.sources.warehouse import Warehouse
from barhouse.weeks import DateRange

KEY_REPAIR = "repair-keys"
REFILING = "refile-facts"


def update_stock_history(listing: DataFrame, warehouse: Warehouse) -> None:
    """Merge new listing snapshots into the SCD Type 2 history table."""
    table = warehouse.stock_history
    table.replace(merge_scd2_history(table.read(), listing))


def enrich_instruments(listing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update names and markets from the latest listing; return all rows with a `changed` flag."""
    table = warehouse.dim_instrument
    with_attributes = dimensions.with_listing_attributes(table.read(), listing)
    enriched = storage.materialize(with_attributes, "enriched-instruments")
    table.replace(enriched)
    return enriched


def complete_calendar(
    raw_bars: DataFrame,
    holidays: DataFrame,
    warehouse: Warehouse,
    exchange: str = HOME_EXCHANGE,
) -> None:
    """Fill date dimension gaps, extend it to cover the lake's partition dates and flag holidays."""
    table = warehouse.dim_date
    partition_dates = (
        raw_bars.select(*schemas.DAY_PARTITION)
        .distinct()
        .select(folder_date().alias("full_date"))
    )
    dates = table.read().select("full_date").union(partition_dates)
    table.replace(dimensions.build_full_calendar(dates, holidays, exchange))


def merge_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Deduplicate to one key and row per instrument, and remap facts to the canonical keys.

    The mapping is not idempotent, because a key can be both a source and a target. An interrupted
    repair therefore resumes from its staged facts, and no other job can write facts in between.
    Returns `old_key`, `new_key` and `n_facts` for the remapped facts.
    """
    table = warehouse.facts
    dim_table = warehouse.dim_instrument

    def deduplicate_dimension() -> None:
        dim_table.replace(dimensions.deduplicate_instruments(dim_table.read()))

    rewritten = table.finish_rewrite(KEY_REPAIR, deduplicate_dimension)
    if rewritten is None:
        key_map = storage.materialize(
            dimensions.build_key_mapping(dim_table.read()), "key-map"
        )
        facts = table.read().withColumnRenamed("instrument_key", "old_key")
        paths = table.partitions_of(
            join_lookup(facts, key_map, ["old_key"], "date_key", "left_semi")
        )
        affected = facts.where(table.partition_path().isin(paths))
        mapped = join_lookup(affected, key_map, ["old_key"], "datetime", "left")
        rekeyed = mapped.withColumn("instrument_key", coalesce("new_key", "old_key"))
        rewritten = table.rewrite(
            KEY_REPAIR, rekeyed.drop("new_key"), paths, deduplicate_dimension
        )
    remapped = rewritten.where(col("instrument_key") != col("old_key"))
    grouped = remapped.groupBy("old_key", col("instrument_key").alias("new_key"))
    return grouped.agg(count("*").alias("n_facts"))


def count_facts_per_key(facts: DataFrame, remap_counts: DataFrame) -> DataFrame:
    """Count total facts, remapped facts and source keys per key after `merge_duplicate_keys`."""
    fact_stats = facts.groupBy("instrument_key").agg(
        count("*").alias("n_facts"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )
    remap_stats = remap_counts.groupBy(col("new_key").alias("instrument_key")).agg(
        F.sum("n_facts").alias("n_moved"), count("*").alias("n_given_up")
    )
    has_original_facts = (col("n_facts") > col("n_moved")).cast("bigint")
    return (
        fact_stats.join(remap_stats, "instrument_key", "left")
        .fillna(0, ["n_moved", "n_given_up"])
        .select(
            "instrument_key",
            "n_facts",
            "n_moved",
            (col("n_given_up") + has_original_facts).alias("n_old_keys"),
            "first_date_key",
            "last_date_key",
        )
    )


def refile_facts(warehouse: Warehouse) -> DataFrame:
    """Move facts stored in the wrong date partition to the one matching their `date_key`.

    A weekly load overwrites whole partitions, which would delete late-arriving facts from other
    weeks. Only partition columns change, and only source and target partitions are rewritten.
    Returns `n_facts` moved per instrument type, `old_partition` and `new_partition`.
    """
    table = warehouse.facts
    fact_date = date_key_to_date("date_key")
    rewritten = table.finish_rewrite(REFILING)
    if rewritten is None:
        partition_exprs = {
            "year": year(fact_date),
            "month": month(fact_date),
            "day": dayofmonth(fact_date),
        }
        partition_dates = (
            table.read().select(*schemas.FACT_PARTITION, "date_key").distinct()
        )
        mismatched = storage.materialize(
            partition_dates.where(folder_date() != fact_date), "misfiled-days"
        )
        paths = table.partitions_of(
            mismatched.unionByName(mismatched.withColumns(partition_exprs))
        )
        affected = table.read_partitions(paths).withColumn(
            "old_partition", folder_date()
        )
        rewritten = affected.withColumns(partition_exprs)
        if paths:
            rewritten = table.rewrite(REFILING, rewritten, paths)
    moved = rewritten.where(col("old_partition") != fact_date)
    grouped = moved.groupBy(
        "instrument_type", "old_partition", fact_date.alias("new_partition")
    )
    return grouped.agg(count("*").alias("n_facts"))


def refresh_daily_bars(
    facts: DataFrame, warehouse: Warehouse, date_range: DateRange | None = None
) -> None:
    """Rebuild daily bars for `date_range` (default: all dates), leaving other dates unchanged.

    Partitions in the range that no longer have any valid facts are cleared.
    """
    table = warehouse.daily_bars
    in_range = (
        lit(True)
        if date_range is None
        else is_date_key_in_range("date_key", date_range)
    )
    bars = daily_bars(facts.where(in_range))
    stale_partitions = table.partitions_of(table.read().where(in_range))
    if stale_partitions:
        stale_partitions -= table.partitions_of(bars)
    table.write(bars)
    table.write_empty(stale_partitions)
