"""Tests for the lake file index and the loads and merges that rely on it."""

import os
import uuid
from datetime import date
from pathlib import Path

from barhouse import schemas
from barhouse.markets import PRIME
from barhouse.plans import corrections, load
from barhouse.sources import lines
from barhouse.sources.index import FileIndex
from barhouse.sources.landed import LandedFiles
from barhouse.sources.layouts import CANONICAL
from barhouse.sources.snapshot import Snapshot
from barhouse.weeks import DateRange
from tests.building import (
    LOAD_TIME,
    RUN_DATE,
    read_files,
    make_dataframe,
    make_instrument,
    make_raw_bar,
    write_files,
    write_snapshot,
)
from tests.comparing import collect_sorted_rows
from tests.planning import executed_plans


def csv(*records):
    """Build canonical-layout CSV content from (symbol, day) pairs in January 2025."""
    body = (
        f"2025-01-{day} 09:00:00,1,1,1,1,5,{symbol},2025-01-{day}\n"
        for symbol, day in records
    )
    return f"{CANONICAL.header}\n{''.join(body)}"


def path(day, name="data.csv", root=PRIME.root, month="01"):
    return f"{root}/year=2025/month={month}/day={day}/{name}"


def bars(spark, symbol, day):
    return make_dataframe(
        spark, schemas.RAW, [make_raw_bar(symbol, f"2025-01-{day} 09:00:00")]
    )


def corrupt_files(lake, *paths):
    """Corrupt files so that reading them fails, preserving their size and modification time."""
    for file in (Path(lake.path, relative_path) for relative_path in paths):
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def assert_all_readers_see(lake, expected_symbols, market=PRIME, interval="1m"):
    root = lake.root(market, interval)
    indexed_dfs = lake.raw_bars([market], interval), lake.files().raw_bars(
        [market], interval
    )
    for df in (root.read(), root.table.read(), *indexed_dfs):
        assert sorted(row.symbol for row in df.collect()) == list(expected_symbols)


def test_all_readers_skip_the_same_files(lake):
    part_file_name = f"part-00000-{uuid.uuid4()}.c000.csv"
    ignored_names = [
        "data.csv.tmp",
        "data.v2.csv",
        "my data.csv",
        "notes.txt",
        "_data.csv",
        ".csv",
    ]
    write_files(
        lake.path, {path("06", name): csv(("X", "06")) for name in ignored_names}
    )
    valid_names = {"A": "data.csv", "B": part_file_name, "C": "Data-2.csv"}
    write_files(
        lake.path,
        {path("06", name): csv((symbol, "06")) for symbol, name in valid_names.items()},
    )
    assert dict(lake.register().collect()) == {
        path("06", name): "bad_path" for name in ignored_names[:4]
    }
    assert_all_readers_see(lake, "ABC")
    skipped_uploads = LandedFiles.under(lake.spark, lake.path).skipped_files().collect()
    assert (path("06", part_file_name), "bad_path") in skipped_uploads


def test_every_file_is_classified_as_data_or_skipped(spark, tmp_path):
    files = {
        path("06"): csv(),
        path("06", "empty.csv"): "",
        path("06", "_started_1"): "",
    }
    files |= {
        path("06", "other.csv"): "a;b",
        path("32"): csv(),
        "../outside.csv": csv(),
    }
    archive_rows = [
        {"path": name, "content": content} for name, content in files.items()
    ]
    landed_files = Snapshot(
        spark, write_snapshot(tmp_path, {"lake_files": archive_rows})
    ).landed_files()
    expected_reasons = [
        "empty_file",
        "bad_path",
        "unknown_header",
        "bad_path",
        "bad_path",
    ]
    assert dict(landed_files.skipped_files().collect()) == dict(
        zip(list(files)[1:], expected_reasons)
    )
    assert lines.collect_paths(landed_files.data_files) == [path("06")]


def test_index_update_reads_only_new_and_modified_files(spark, tmp_path, monkeypatch):
    paths_per_read = []
    original_read = lines.read_listed
    monkeypatch.setattr(
        lines,
        "read_listed",
        lambda *args: paths_per_read.append(args[2]) or original_read(*args),
    )
    data_dir = tmp_path / "area"
    index_dir = tmp_path / "index"
    index = FileIndex(spark, str(data_dir), str(index_dir))
    write_files(data_dir, {path(day): csv(("A", day)) for day in ("06", "07", "08")})
    index.update()
    write_files(
        data_dir, {path("07"): csv(("A", "02"), ("A", "07")), path("09"): csv()}
    )
    (data_dir / path("08")).unlink()
    assert collect_sorted_rows(
        index.update().select("day", "n_records", "first_date", "last_date")
    ) == [
        ("06", 1, date(2025, 1, 6), date(2025, 1, 6)),
        ("07", 2, date(2025, 1, 2), date(2025, 1, 7)),
        ("09", 0, None, None),
    ]
    index_files_before = read_files(index_dir)
    index.update()
    assert list(map(sorted, paths_per_read[1:])) == [[path("07"), path("09")]]
    assert read_files(index_dir) == index_files_before


def test_load_scans_only_target_week_once_including_late_arriving_data(lake, warehouse):
    other_week_files = {
        path(day): csv(("X", day)) for day in ("02", "03", "13", "20", "27")
    }
    write_files(lake.path, other_week_files | {path("06"): csv(("A", "06"))})
    lake.files()
    corrupt_files(lake, *other_week_files)
    write_files(lake.path, {path("20", month="06"): csv(("Late", "07"), ("X", "31"))})
    lake.root(PRIME).write(
        bars(lake.spark, "two\nlines", "08").replace("2025-01-08 09:00:00", "t")
    )
    with executed_plans(lake.spark) as plans:
        report = load.load_from_lake(lake, warehouse, RUN_DATE, LOAD_TIME)
    assert sum("Scan csv" in plan for plan in plans) == 1
    assert collect_sorted_rows(warehouse.facts.read().select("date_key", "month")) == [
        (20250106, 1),
        (20250107, 6),
        (20250108, 1),
    ]
    assert report.types_without_bars == ("forex", "index")


def test_merge_corrections_skips_files_outside_date_range(lake, warehouse):
    warehouse.dim_instrument.append(
        make_dataframe(lake.spark, schemas.DIM_INSTRUMENT, [make_instrument(1, "A")])
    )
    invalid_date_csv = csv(("A", "07")).replace(",2025-01-07", ",junk")
    files = {path("02"): csv(("A", "02")), path("20"): csv(("A", "06"), ("A", "20"))}
    write_files(lake.path, files | {path("21"): invalid_date_csv})
    lake.files()
    corrupt_files(lake, path("02"))
    date_range = DateRange.including(date(2025, 1, 6), date(2025, 1, 7))
    corrections.merge_corrections(
        lake.raw_bars(days=date_range), warehouse, LOAD_TIME, date_range
    )
    assert collect_sorted_rows(warehouse.facts.read().select("date_key")) == [
        (20250106,),
        (20250107,),
    ]
