"""Tests for CSV lake reads and writes, catalog tables and externally written files."""

from datetime import date
from itertools import product
from math import inf, nan

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from barhouse import schemas
from barhouse.markets import FOREX, PRIME
from barhouse.sources.archive import unpack_files
from barhouse.sources.landed import LandedFiles
from barhouse.sources.layouts import CANONICAL, DAILY, WITH_TICKER
from tests.building import read_files, make_dataframe, make_raw_bar, write_files
from tests.comparing import assert_same_rows

DAY = "year=2025/month=01/day=06"


def bars(spark, *symbols_and_days):
    rows = [
        make_raw_bar(symbol, f"2025-01-{day} 09:00:00")
        for symbol, day in symbols_and_days
    ]
    return make_dataframe(spark, schemas.RAW, rows)


def read_symbol_days(root):
    return root.read().select("symbol", "day")


def test_special_characters_and_doubles_round_trip(spark, lake):
    texts = ["".join(chars) for chars in product('a ,"\\\n\r#é', repeat=3)]
    rows = [
        make_raw_bar(text, "2025-01-06 09:00:00", datetime_str=text) for text in texts
    ]
    doubles = [nan, inf, -inf, 5e-324, 0.1 + 0.2, None]
    rows += [
        make_raw_bar("1.T", "2025-01-07", close=price, volume=-(2**63))
        for price in doubles
    ]
    input_df = make_dataframe(spark, schemas.RAW, rows)
    root = lake.root(PRIME)
    root.write(input_df)
    assert_same_rows(root.read(), input_df)
    assert_same_rows(root.table.read(), input_df)


def test_writes_one_file_with_header_per_day_partition(spark, lake):
    batch_df = bars(spark, ("1.T", "06"), ("2.T", "06"))
    lake.root(PRIME).write(batch_df.select(*reversed(batch_df.columns)).repartition(2))
    ((path, content),) = read_files(lake.path).items()
    header, *records = content.decode().splitlines()
    assert (
        path.startswith(f"stock/price/jp_prime/{DAY}/") and header == CANONICAL.header
    )
    assert min(records) == "2025-01-06 09:00:00,12.0,13.0,9.0,10.0,100,1.T,2025-01-06"


def test_overwrite_replaces_only_partitions_in_batch(spark, lake):
    root = lake.root(PRIME)
    root.write(bars(spark, ("1.T", "06"), ("1.T", "07")))
    root.write(bars(spark, ("2.T", "07"), ("2.T", "08")))
    assert_same_rows(
        read_symbol_days(root), [("1.T", "06"), ("2.T", "07"), ("2.T", "08")]
    )


def test_append_keeps_duplicates(spark, lake):
    for _ in range(2):
        lake.root(PRIME).write(bars(spark, ("1.T", "06")), "append")
    assert_same_rows(read_symbol_days(lake.root(PRIME)), 2 * [("1.T", "06")])


def test_run_date_overrides_bar_date_for_partitioning(spark, lake):
    rows = [
        make_raw_bar("1.T", "2025-01-06"),
        make_raw_bar("2.T", "2025-01-06", date_str="junk"),
    ]
    lake.root(PRIME).write(
        make_dataframe(spark, schemas.RAW, rows), run_date=date(2025, 2, 3)
    )
    result_df = lake.root(PRIME).read().select("date_str", *schemas.DAY_PARTITION)
    assert_same_rows(
        result_df, [("2025-01-06", "2025", "02", "03"), ("junk", "2025", "02", "03")]
    )


def test_writing_empty_or_none_batch_is_noop(spark, lake):
    lake.root(PRIME).write(bars(spark, ("1.T", "06")))
    files_before = read_files(lake.path)
    lake.root(PRIME).write(bars(spark))
    lake.root(PRIME).write(bars(spark), run_date=date(2025, 1, 6))
    lake.root(PRIME).write(None)
    assert read_files(lake.path) == files_before


def test_invalid_bar_date_fails_write_and_preserves_existing_data(spark, lake):
    root = lake.root(PRIME)
    root.write(bars(spark, ("1.T", "06")))
    with pytest.raises(PySparkException, match="no day folder"):
        root.write(bars(spark, ("2.T", "06"), ("2.T", "32")))
    assert_same_rows(read_symbol_days(root), [("1.T", "06")])


def test_write_errors_are_raised(spark, lake):
    write_files(lake.path, {"stock": "a file where the folder should be"})
    with pytest.raises(Py4JJavaError):
        lake.root(PRIME).write(bars(spark, ("1.T", "06")))


def test_intervals_do_not_overwrite_each_other(spark, lake):
    for interval in ("1m", "1h", "1d"):
        lake.root(FOREX, interval).write(bars(spark, (interval, "06")))
    for interval in ("1m", "1h", "1d"):
        assert_same_rows(
            lake.root(FOREX, interval).table.read().select("symbol"), [(interval,)]
        )


def test_register_discovers_new_partitions_and_drop_table_keeps_files(spark, lake):
    root = lake.root(PRIME)
    root.register()
    write_files(
        root.path, {f"{DAY}/data.csv": f"{CANONICAL.header}\r\nt,1,2,3,4,5.0,1.T,d\r\n"}
    )
    assert root.table.read().isEmpty()
    root.register()
    assert root.table.partitions().collect() == [("2025", "01", "06")]
    spark.sql(f"DROP TABLE {root.table.identifier}")
    assert root.read().select("volume", "date_str").collect() == [(5, "d")]


@pytest.mark.parametrize("layout", [WITH_TICKER, DAILY])
def test_root_read_rejects_non_canonical_layout(lake, layout):
    record = ",".join(
        "2025-01-06" if "Date" in field else "1" for field in layout.fields
    )
    write_files(
        lake.root(PRIME).path, {f"{DAY}/data.csv": f"{layout.header}\n{record}\n"}
    )
    with pytest.raises(Py4JJavaError, match="CSV header"):
        lake.root(PRIME).read().select("symbol", "date_str").collect()


def test_parses_symbol_and_date_from_each_layout(spark, tmp_path):
    files = {
        "a.csv": f"{CANONICAL.header}\nt,1,2,3,4,5,A,2025-01-06\n",
        "b.csv": f"{WITH_TICKER.header}\nt,1,2,3,4,5,B,B,2025-01-07\n",
        "c.csv": f"{DAILY.header}\n2025-01-08,1,2,3,4,5,C\n",
        "d.csv": "Symbol;Date\nD;2025-01-09\n",
        "e.csv.tmp": f"{CANONICAL.header}\nt,1,2,3,4,5,E,2025-01-06\n",
    }
    landing_dir = tmp_path / "some é area"
    write_files(landing_dir / PRIME.root / DAY, files)
    landed_files = LandedFiles.under(spark, str(landing_dir))
    expected = [("A", "2025-01-06"), ("B", "2025-01-07"), ("C", "2025-01-08")]
    assert_same_rows(landed_files.raw_bars().select("symbol", "date_str"), expected)
    skip_reasons = {
        path.split("/")[-1]: reason
        for path, reason in landed_files.skipped_files().collect()
    }
    assert skip_reasons == {"d.csv": "unknown_header", "e.csv.tmp": "bad_path"}


def test_scan_splits_large_file_across_tasks_and_drops_only_first_line(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    symbols = [f"{i}.T" if i % 2 else "Symbol" for i in range(1_000)]
    lines = [DAILY.header.replace("Symbol", symbol) for symbol in symbols]
    content = "\r\n".join(lines)
    files = {"large.csv": content, "marked.csv": f"\N{BYTE ORDER MARK}{content}"}
    write_files(tmp_path / PRIME.root / DAY, files)
    records_df = LandedFiles.under(session, str(tmp_path)).scan()
    assert_same_rows(records_df.select("symbol"), [(symbol,) for symbol in symbols[1:]])
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 5


def test_unpack_files_preserves_bytes_and_rejects_path_traversal(spark, tmp_path):
    paths = ["a/b.csv.gz", "../escaped", "a/../../escaped", f"{tmp_path}/absolute"]
    rows = [{"path": path, "content": "é\r\n"} for path in paths] + [
        {"path": "c", "content": ""}
    ]
    rejected_paths = unpack_files(
        make_dataframe(spark, schemas.FILE_ARCHIVE, rows), str(tmp_path / "an area")
    )
    assert_same_rows(rejected_paths, zip(paths[1:]))
    assert read_files(tmp_path, "*") == {
        "an area/a/b.csv.gz": "é\r\n".encode(),
        "an area/c": b"",
    }
