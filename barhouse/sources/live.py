"""Download bars from a live quote service on the executors, respecting its rate limit."""

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, wait
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from barhouse import schemas
from barhouse.operators.frames import FIELDS
from barhouse.sources import storage
from barhouse.sources.providers import BAR_COLUMNS, REQUEST, FetchResult
from barhouse.weeks import DateRange

RESPONSE_SCHEMA = schemas.table(
    symbol=schemas.STRING,
    bar_interval=schemas.STRING,
    bar_start=schemas.TIME,
    open=schemas.DOUBLE,
    high=schemas.DOUBLE,
    low=schemas.DOUBLE,
    close=schemas.DOUBLE,
    volume=schemas.BIGINT,
    error=schemas.STRING,
)


@dataclass(frozen=True)
class LiveProvider:
    """Calls a quote service from the executors, once per request.

    `download(symbol, start=..., end=..., interval=...)` returns a pandas DataFrame with a
    DatetimeIndex and the columns Open, High, Low, Close and Volume, optionally with tickers as a
    second column level. Without a DatetimeIndex, `bar_start` is null. It may also return no data,
    raise, or exceed `timeout_seconds`, which counts as a failure; each affects only that symbol.

    `connections` tasks share `requests_per_second` evenly, so the rate limit holds cluster-wide
    while slow requests overlap. Retries, up to `attempts` calls in total, count against it too.
    Responses are persisted about every `wave_seconds`, which bounds the work lost with an executor.
    """

    download: Callable[..., pd.DataFrame | None]
    requests_per_second: float = 1.0
    connections: int = 4
    attempts: int = 2
    wave_seconds: float = 600.0
    timeout_seconds: float = 60.0

    def __post_init__(self) -> None:
        durations = self.wave_seconds, self.timeout_seconds
        if (
            min(self.requests_per_second, self.connections, self.attempts, *durations)
            <= 0
        ):
            raise ValueError("the limits of a live provider must be positive")

    def fetch(self, requests: DataFrame, days: DateRange) -> FetchResult:
        """Download eagerly and persist the responses so later actions do not repeat requests."""
        spark = requests.sparkSession
        distinct_requests = requests.select(*REQUEST).distinct()
        download_dir = storage.create_temp_dir(spark, "downloads")
        with storage.cached(distinct_requests) as n_requests:
            n_batches = ceil(
                n_requests / (self.requests_per_second * self.wave_seconds)
            )
            for batch_id in range(n_batches):
                batch = distinct_requests.where(
                    pmod(xxhash64(*REQUEST), lit(n_batches)) == batch_id
                )
                storage.create_writer(self._answers(batch, days), "append").parquet(
                    download_dir
                )
        responses = storage.read_parquet(spark, download_dir, RESPONSE_SCHEMA)
        has_error = col("error").isNotNull()
        errors = responses.where(has_error).select(*REQUEST, "error")
        bars = responses.where(~has_error).select(*BAR_COLUMNS)
        return FetchResult(bars, requests.distinct().join(errors, REQUEST, "left"))

    def _answers(self, requests: DataFrame, days: DateRange) -> DataFrame:
        n_tasks = min(
            self.connections, requests.sparkSession.sparkContext.defaultParallelism
        )
        download = self.download
        max_attempts = self.attempts
        delay = 1 / self.requests_per_second
        start = days.start
        end = days.end
        timeout = self.timeout_seconds

        def download_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rate_limiter = _throttle_requests(
                TaskContext.get().partitionId() * delay, every=n_tasks * delay
            )

            def download_throttled(symbol: str, interval: str) -> pd.DataFrame | None:
                next(rate_limiter)
                call = partial(
                    download, symbol, start=start, end=end, interval=interval
                )
                return _call_with_timeout(timeout, call)

            for batch in batches:
                for request in batch.to_pylist():
                    yield _fetch_with_retries(download_throttled, request, max_attempts)

        return requests.repartition(n_tasks).mapInArrow(
            download_partition, RESPONSE_SCHEMA
        )


def _fetch_with_retries(
    download: Callable[[str, str], pd.DataFrame | None],
    request: dict[str, str],
    max_attempts: int,
) -> pa.RecordBatch:
    """Return a request's bars, or a single row with the last error if every attempt fails."""
    schema = to_arrow_schema(RESPONSE_SCHEMA)
    for _ in range(max_attempts):
        try:
            response = download(request["symbol"], request["bar_interval"])
            if response is None or response.empty:
                return pa.RecordBatch.from_pylist([], schema)
            request_columns = {
                name: [request.get(name)] * len(response)
                for name in (*REQUEST, "error")
            }
            return pa.RecordBatch.from_pydict(
                request_columns | _bar_columns(response), schema
            )
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
    return pa.RecordBatch.from_pylist([request | {"error": error}], schema)


def _call_with_timeout(
    timeout: float, call: Callable[[], pd.DataFrame | None]
) -> pd.DataFrame | None:
    """Run `call` with a timeout in seconds. A hung call is abandoned in its daemon thread."""
    future: Future = Future()

    def run() -> None:
        try:
            future.set_result(call())
        except Exception as exc:
            future.set_exception(exc)

    threading.Thread(target=run, daemon=True).start()
    if not wait([future], timeout).done:
        raise TimeoutError(f"no answer within {timeout:g} seconds")
    return future.result()


def _throttle_requests(initial_delay: float, every: float) -> Iterator[None]:
    """Yield when the task may send its next request. Delays never cause a catch-up burst."""
    next_request_at = time.monotonic() + initial_delay
    while True:
        time.sleep(max(0.0, next_request_at - time.monotonic()))
        next_request_at = time.monotonic() + every
        yield


def _bar_columns(response: pd.DataFrame) -> dict[str, pa.Array]:
    fields = response.columns.get_level_values(0)
    if not fields.is_unique or FIELDS["close"] not in fields:
        raise ValueError(
            f"the answer's columns are not the fields of one symbol: {list(fields)}"
        )
    columns = {"bar_start": pa.nulls(len(response))}
    if isinstance(response.index, pd.DatetimeIndex):
        columns["bar_start"] = pa.array(response.index.tz_localize(None).as_unit("us"))
    for name, field in FIELDS.items():
        if field in fields:
            values = response.iloc[:, fields.get_loc(field)].to_numpy(
                float, na_value=np.nan
            )
            values = np.trunc(values) if name == "volume" else values
            columns[name] = pa.array(values, mask=~np.isfinite(values))
        else:
            columns[name] = pa.nulls(len(response))
    return columns
