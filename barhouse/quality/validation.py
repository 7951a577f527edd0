"""Validate files and bars before loading, and quarantine invalid ones with a reject reason."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract,
    split,
    when,
)

from barhouse import schemas
from barhouse.functions.times import leading_date, leading_time
from barhouse.functions.values import (
    parse_double,
    first_matching_label,
    is_valid_price,
    whole_number,
)
from barhouse.session import run_concurrently
from barhouse.sources import layouts, storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The accepted and rejected tables written by a validation, with row `counts` by reason."""

    accepted: DataFrame
    rejected: DataFrame
    counts: DataFrame


def with_bar_reject_reason(raw_bars: DataFrame) -> DataFrame:
    """Add a `reason` column naming each raw bar's first failed check, or null if it is valid."""
    body_top = greatest("open", "close")
    body_bottom = least("open", "close")
    checks = {
        "no_symbol": col("symbol") != "",
        "bad_date": leading_date("date_str").isNotNull(),
        "bad_time": leading_time("datetime_str").isNotNull(),
        "bad_price": is_valid_price(*schemas.PRICES),
        "bad_range": (body_top <= col("high")) & (body_bottom >= col("low")),
        "bad_volume": col("volume") >= 0,
    }
    reject_conditions = {
        reason: ~check.eqNullSafe(True) for reason, check in checks.items()
    }
    return raw_bars.withColumn("reason", first_matching_label(reject_conditions))


def validate_raw_bars(
    raw_bars: DataFrame, clean_path: str, quarantine_path: str
) -> ValidationResult:
    """Split raw bars into new clean and quarantine tables, writing each bar to exactly one."""
    checked = with_bar_reject_reason(
        raw_bars.select("instrument_type", *schemas.RAW.names)
    )
    accepted = checked.where(col("reason").isNull()).drop("reason")
    rejected = checked.where(col("reason").isNotNull())
    return write_validation_result(
        accepted, clean_path, rejected, quarantine_path, "instrument_type"
    )


def with_file_reject_reason(files: DataFrame) -> DataFrame:
    """Add partition columns, the detected `layout` and the first file-level reject `reason`."""
    first_line = regexp_extract("content", r"\A([^\n]*?)(\r?\n|\z)", 1)
    files_with_layout = layouts.with_partition_columns(files).withColumn(
        "layout", layouts.detect_layout(first_line)
    )
    reject_conditions = {
        "bad_path": ~col("is_data_path"),
        "empty_file": col("content") == "",
        "unknown_header": col("layout").isNull(),
    }
    return files_with_layout.withColumn(
        "reason", first_matching_label(reject_conditions)
    )


def with_record_reject_reason(data_files: DataFrame) -> DataFrame:
    """Explode files into one row per record, with `line_no`, fields and first reject `reason`."""
    lines = data_files.select(
        "path",
        *layouts.PARTITION_COLUMNS,
        "layout",
        posexplode(split("content", r"\r?\n")).alias("position", "line"),
    )
    lines = lines.where((col("position") > 0) & (col("line") != ""))
    # Each file is one input row. Rebalance its lines so a large file is not parsed by one task.
    records = layouts.split_fields(lines.hint("rebalance"))
    has_invalid_number = (
        col("volume").isNotNull() & whole_number(col("volume")).isNull()
    )
    for price in map(col, schemas.PRICES):
        has_invalid_number |= price.isNotNull() & parse_double(price).isNull()
    reject_conditions = {
        "repeated_header": col("line") == layouts.get_layout_header(col("layout")),
        "field_count": col("is_ragged"),
        "no_symbol": col("symbol").isNull(),
        "bad_date": leading_date("date_str").isNull(),
        "bad_number": has_invalid_number,
    }
    return records.withColumns(
        {
            "line_no": col("position") + 1,
            "reason": first_matching_label(reject_conditions),
        }
    )


def validate_files(
    files: DataFrame, accepted_path: str, quarantine_path: str
) -> ValidationResult:
    """Validate a table of whole files and write valid records in the raw schema, plus `root`.

    The quarantine identifies invalid records by path and line number, using line 0 for rejected
    files. Neither output table may already exist.
    """
    files = with_file_reject_reason(files)
    is_valid = col("reason").isNull()
    records = with_record_reject_reason(files.where(is_valid))
    records = records.withColumn("line", when(~is_valid, col("line")))
    records = storage.materialize(records, "checked-records")
    accepted = layouts.cast_numeric_columns(records.where(is_valid)).select(
        *schemas.RAW.names, "root"
    )
    bad_files = files.where(~is_valid).select("path", lit(0).alias("line_no"), "reason")
    bad_records = records.where(~is_valid).select("path", "line_no", "reason", "line")
    rejected = bad_records.unionByName(bad_files, allowMissingColumns=True)
    return write_validation_result(accepted, accepted_path, rejected, quarantine_path)


def write_validation_result(
    accepted: DataFrame,
    accepted_path: str,
    rejected: DataFrame,
    rejected_path: str,
    *count_by: str
) -> ValidationResult:
    """Write the accepted and rejected tables, and count their rows by reason."""
    clean, quarantine = run_concurrently(
        accepted.sparkSession,
        [
            lambda: storage.save_parquet(accepted, accepted_path),
            lambda: storage.save_parquet(rejected.hint("rebalance"), rejected_path),
        ],
    )
    all_rows = clean.unionByName(quarantine, allowMissingColumns=True)
    counts = all_rows.groupBy(
        *count_by, coalesce("reason", lit("accepted")).alias("reason")
    )
    counts = counts.agg(count("*").alias("n_rows"))
    if log.isEnabledFor(logging.INFO):
        log.info("rows by reason: %s", sorted(map(tuple, counts.collect())))
    return ValidationResult(clean, quarantine, counts)
