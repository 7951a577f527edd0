"""Explicit schemas for all tables, shared by readers and writers. No schema is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
BIGINT = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are in the venue's local time, so results do not depend on the session time zone.
TIME = TimestampNTZType()


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with `columns` appended."""
    return StructType([*schema, *table(**columns)])


PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
DAY_PARTITION = ("year", "month", "day")
INTERVAL_PARTITION = ("bar_interval", *DAY_PARTITION)
FACT_PARTITION = ("instrument_type", *DAY_PARTITION)

# Source data from providers and the exchange.

TICKS = table(
    tick_id=BIGINT,
    symbol=STRING,
    ts=TIME,
    utc_offset_min=INT,
    price=DOUBLE,
    size=BIGINT,
    received_at=TIME,
    error=STRING,
)

FRAMES = table(
    frame_id=BIGINT,
    requested=STRING,
    bar_interval=STRING,
    fetched_at=TIME,
    times=ArrayType(TIME),
    series=ArrayType(table(field=STRING, ticker=STRING, cells=ArrayType(DOUBLE))),
)

LISTING = table(
    code=STRING, snapshot_date=DATE, name=STRING, segment=STRING, industry=STRING
)

WATCHLIST = table(symbol=STRING, instrument_type=STRING)

HOLIDAYS = table(holiday_date=DATE, exchange=STRING, name=STRING)

# Lake tables. Price columns follow the provider's order, which differs from the fact table's.

RAW_FILE = table(
    datetime_str=STRING,
    close=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    open=DOUBLE,
    volume=BIGINT,
    symbol=STRING,
    date_str=STRING,
)

RAW = extend_schema(RAW_FILE, year=STRING, month=STRING, day=STRING)

FILE_ARCHIVE = table(path=STRING, modified_at=TIME, content=STRING)

# Per-file statistics. `n_loose_volumes` counts whole volumes not written as integers, like 100.0.
FILE_CONTENT = table(
    layout=STRING,
    n_records=BIGINT,
    n_headers=BIGINT,
    n_dated=BIGINT,
    first_date=DATE,
    last_date=DATE,
    first_time_date=DATE,
    last_time_date=DATE,
    n_loose_volumes=BIGINT,
    may_span_lines=BOOLEAN,
)

FILE_INDEX = StructType(
    [
        *table(path=STRING, size=BIGINT, modified_ns=BIGINT, status=STRING),
        *table(root=STRING, year=STRING, month=STRING, day=STRING),
        *FILE_CONTENT,
    ]
)

FETCH_LOG = table(
    symbol=STRING,
    instrument_type=STRING,
    status=STRING,
    n_bars=BIGINT,
    error=STRING,
    since=DATE,
    market=STRING,
    bar_interval=STRING,
)

# Warehouse tables.

DIM_DATE = table(
    date_key=INT,
    full_date=DATE,
    year=INT,
    month=INT,
    day=INT,
    day_of_week=INT,
    day_name=STRING,
    week_of_year=INT,
    quarter=INT,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
)

DIM_INSTRUMENT = table(
    instrument_key=BIGINT,
    symbol=STRING,
    name=STRING,
    instrument_type=STRING,
    market=STRING,
    currency=STRING,
    exchange=STRING,
    effective_start_date=DATE,
    effective_end_date=DATE,
    is_current=BOOLEAN,
)

FACTS = table(
    date_key=INT,
    instrument_key=BIGINT,
    datetime=TIME,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=BIGINT,
    load_timestamp=TIME,
    instrument_type=STRING,
    year=INT,
    month=INT,
    day=INT,
)

STOCK_HISTORY = table(
    symbol=STRING,
    version=INT,
    name=STRING,
    segment=STRING,
    industry=STRING,
    effective_start_date=DATE,
    effective_end_date=DATE,
    is_current=BOOLEAN,
)

DAILY_BARS = table(
    instrument_key=BIGINT,
    date_key=INT,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=BIGINT,
    n_bars=BIGINT,
    vwap=DOUBLE,
)
