"""Builders for small test tables. All symbols, names and prices in the tests are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barhouse import schemas
from barhouse.markets import PRIME
from barhouse.sources.snapshot import TABLES

RUN_DATE = date(2025, 1, 15)
LOAD_TIME = datetime(2025, 1, 15, 14, 40)
TYPED_RAW = schemas.extend_schema(schemas.RAW, instrument_type=schemas.STRING)

at = datetime.fromisoformat


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_snapshot(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write a snapshot to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path | str, files: dict[str, str]) -> None:
    for path, content in files.items():
        target = Path(folder, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode())


def read_files(folder: Path | str, pattern: str = "part-*") -> dict[str, bytes]:
    paths = (path for path in Path(folder).rglob(pattern) if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def make_tick(
    tick_id: int, symbol: str, ts: str | datetime, price: float | None, **overrides
) -> dict:
    ts = at(ts) if isinstance(ts, str) else ts
    defaults = {"size": 100, "utc_offset_min": 540, "received_at": ts}
    return (
        {"tick_id": tick_id, "symbol": symbol, "ts": ts, "price": price}
        | defaults
        | overrides
    )


def make_raw_bar(
    symbol: str | None, time: str, folder: str | None = None, **overrides
) -> dict:
    """Build a stock bar with distinct OHLC prices. `time` sets its default date and partition."""
    year, month, day = (folder or time[:10]).split("-")
    return {
        "instrument_type": "stock",
        "symbol": symbol,
        "datetime_str": time,
        "date_str": time[:10],
        "open": 10.0,
        "high": 13.0,
        "low": 9.0,
        "close": 12.0,
        "volume": 100,
        "year": year,
        "month": month,
        "day": day,
    } | overrides


def make_fact(
    key: int, time: str | datetime, close: float | None = 12.0, **overrides
) -> dict:
    """Build a stock fact with all prices set to `close`, in the partition for its date."""
    time = at(time) if isinstance(time, str) else time
    return {
        "instrument_key": key,
        "date_key": int(time.strftime("%Y%m%d")),
        "datetime": time,
        **dict.fromkeys(schemas.PRICES, close),
        "volume": 100,
        "load_timestamp": datetime(2025, 1, 1),
        "instrument_type": "stock",
        "year": time.year,
        "month": time.month,
        "day": time.day,
    } | overrides


def make_daily_facts(
    key: int, closes: list[float | None], start_date: str = "2024-10-01"
) -> list[dict]:
    """Build one fact per consecutive day from `start_date`, skipping days whose close is None."""
    start = at(f"{start_date} 15:00")
    days = (
        (start + timedelta(days=offset), close) for offset, close in enumerate(closes)
    )
    return [
        make_fact(key, time, float(close)) for time, close in days if close is not None
    ]


def make_instrument(
    key: int, symbol: str | None, instrument_type: str = "stock", **overrides
) -> dict:
    row = {"instrument_key": key, "symbol": symbol, "instrument_type": instrument_type}
    return row | {"market": "prime"} | overrides


def listed(code: str, snapshot: str = "2025-01-13", **overrides) -> dict:
    row = {"code": code, "snapshot_date": date.fromisoformat(snapshot)}
    return row | {"segment": PRIME.segment} | overrides
