"""External catalog tables that expose lake and warehouse directories to SQL queries."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    lit,
    str_to_map,
    struct,
)
from pyspark.sql.types import StringType, StructType

from barhouse.sources import storage


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_partition_spec(path: str) -> str:
    segments = (segment.partition("=") for segment in path.split("/"))
    assignments = (
        f"{_quote_identifier(name)} = {_quote_literal(unquote(value))}"
        for name, _, value in segments
    )
    return f"PARTITION ({', '.join(assignments)})"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    location_clause = (
        f"LOCATION {_quote_literal(storage.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
    )


def create_temp_database(spark: SparkSession) -> str:
    """Create a uniquely named database in a temporary directory and return its name."""
    name = f"barhouse_{uuid.uuid4().hex}"
    create_database(spark, name, storage.create_temp_dir(spark, "database"))
    return name


@dataclass(frozen=True)
class ExternalTable:
    """An external table over a directory. Dropping the table does not delete its files.

    Spark reads every non-hidden file in a partition. If `data_files` is set, a companion view,
    `<name>_checked`, reads only the files whose names match that pattern.
    """

    spark: SparkSession
    database: str
    name: str
    location: str
    schema: StructType
    partition_columns: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    data_files: str | None = None

    @property
    def identifier(self) -> str:
        """The quoted, database-qualified table name."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.name)}"

    def register(self) -> None:
        """Create the table if needed and sync the catalog with the partitions and files on disk."""
        self._declare()
        if self.partition_columns:
            self.spark.catalog.recoverPartitions(self.identifier)
        else:
            self.spark.catalog.refreshTable(self.identifier)

    def add_partitions(self, locations: Mapping[str, str]) -> None:
        """Create the table if needed and register any of the given partitions that are missing.

        `locations` maps Hive-style partition names, such as `year=2025/month=01`, to directories,
        which may be outside the table location.
        """
        self._declare()
        registered = {
            name
            for (name,) in self.spark.sql(
                f"SHOW PARTITIONS {self.identifier}"
            ).collect()
        }
        partition_clauses = " ".join(
            f"{_format_partition_spec(name)} LOCATION {_quote_literal(storage.qualify_path(self.spark, location))}"
            for name, location in locations.items()
            if name not in registered
        )
        if partition_clauses:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {partition_clauses}"
            )
        self.spark.catalog.refreshTable(self.identifier)

    def relocate(self, location: str, partition: str | None = None) -> None:
        """Atomically change the location of the table or one of its partitions."""
        partition_spec = _format_partition_spec(partition) if partition else ""
        target = _quote_literal(storage.qualify_path(self.spark, location))
        self.spark.sql(
            f"ALTER TABLE {self.identifier} {partition_spec} SET LOCATION {target}"
        )

    def read(self) -> DataFrame:
        """Read the table through the catalog, using the filtered view if `data_files` is set."""
        return self.spark.table(self._view if self.data_files else self.identifier)

    def partitions(self) -> DataFrame:
        """Return the partitions currently registered in the catalog, with values as strings."""
        values = str_to_map("partition", lit("/"), lit("="))
        registered = self.spark.sql(f"SHOW PARTITIONS {self.identifier}")
        return registered.select(
            *(values[name].alias(name) for name in self.partition_columns)
        )

    def profile(self) -> DataFrame:
        """Return each column's catalog metadata and its count of non-null, non-empty values."""
        df = self.read()
        description = self.spark.sql(
            f"DESCRIBE EXTENDED {self.identifier} AS JSON"
        ).first()[0]
        partition_columns = json.loads(description).get("partition_columns", [])
        column_stats = []
        for column in df.schema:
            value = df[column.name]
            is_populated = (
                value != "" if column.dataType == StringType() else value.isNotNull()
            )
            column_stats.append(
                struct(
                    lit(self.name).alias("table_name"),
                    lit(column.name).alias("column_name"),
                    lit(column.dataType.simpleString()).alias("data_type"),
                    lit(column.name in partition_columns).alias("is_partition"),
                    count("*").alias("n_rows"),
                    count_if(is_populated).alias("n_filled"),
                )
            )
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    @property
    def _view(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(f'{self.name}_checked')}"

    def _declare(self) -> None:
        storage.make_dirs(self.spark, self.location)
        self.spark.sql(self._declaration())
        if self.data_files:
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self._view} AS SELECT * FROM {self.identifier}"
                f" WHERE _metadata.file_name RLIKE {_quote_literal(self.data_files)}"
            )

    def _declaration(self) -> str:
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({self.schema.toDDL()})",
            f"USING {self.file_format}",
        ]
        if self.options:
            options = (
                f"{_quote_literal(key)} {_quote_literal(value)}"
                for key, value in self.options.items()
            )
            clauses.append(f"OPTIONS ({', '.join(options)})")
        if self.partition_columns:
            names = map(_quote_identifier, self.partition_columns)
            clauses.append(f"PARTITIONED BY ({', '.join(names)})")
        clauses.append(
            f"LOCATION {_quote_literal(storage.qualify_path(self.spark, self.location))}"
        )
        return " ".join(clauses)
