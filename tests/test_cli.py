"""End-to-end CLI tests, from provider ingestion to warehouse maintenance."""

import shlex

import pytest

from barhouse.cli import build_parser, main
from barhouse.markets import PRIME
from barhouse.plans.answers import read_provider_responses
from barhouse.plans.sql import INGEST_PROVIDER_ANSWERS
from barhouse.sources.catalog import create_temp_database
from barhouse.sources.layouts import WITH_TICKER
from barhouse.sources.sql import SYMBOL_UNIVERSE
from tests.building import listed, make_tick, write_files, write_snapshot
from tests.comparing import assert_matches_sql


def test_weekly_pipeline_commands_populate_tables(spark, tmp_path):
    ticks = [
        make_tick(1, "1.T", "2025-01-06 09:00", 1.0),
        make_tick(2, "^N225", "2025-01-08 09:00", 2.0),
    ]
    ticks.append(make_tick(3, "1.T", "2025-01-02 09:00", 3.0))
    write_snapshot(
        tmp_path, {"quote_ticks": ticks, "exchange_listing": [listed("1", name="One")]}
    )
    database = create_temp_database(spark)
    lake_arg = f"--lake {tmp_path}/lake"
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    listing_arg = f"--listing {tmp_path}/exchange_listing.parquet"
    provider_args = f"--ticks {tmp_path}/quote_ticks.parquet {listing_arg}"

    def run_and_collect(command, table):
        main(shlex.split(f"{command} --database {database}"))
        return spark.table(f"{database}.{table}").collect()

    fact_table = "fact_market_data"
    assert not run_and_collect(f"declare {lake_arg} {warehouse_arg}", fact_table)
    run_week_cmd = (
        f"run-week {lake_arg} {warehouse_arg} {provider_args} --run-date 2025-01-15"
    )
    assert len(run_and_collect(run_week_cmd, fact_table)) == 2
    ingest_cmd = (
        f"ingest {lake_arg} {provider_args} --markets prime --run-date 2025-01-08"
    )
    assert len(run_and_collect(ingest_cmd, "raw_stock_data")) == 2
    assert (
        len(
            run_and_collect(
                f"catch-up {lake_arg} {warehouse_arg} --run-date 2025-01-15", fact_table
            )
        )
        == 3
    )
    assert (
        len(
            run_and_collect(
                f"backfill {lake_arg} {warehouse_arg} --mixed-layouts", fact_table
            )
        )
        == 3
    )
    assert (
        len(run_and_collect(f"refresh-daily-bars {warehouse_arg}", "daily_bars")) == 3
    )
    calendar_cmd = f"complete-calendar {lake_arg} {warehouse_arg} --holidays {tmp_path}/market_holidays.parquet"
    assert len(run_and_collect(calendar_cmd, "dim_date")) == 7
    instruments = run_and_collect(
        f"apply-listing {warehouse_arg} {listing_arg}", "dim_instrument"
    )
    assert {row.name for row in instruments} == {"One", None}


def test_migrates_validates_and_loads_legacy_lake(spark, tmp_path):
    record = "2025-01-06 09:00:00+09:00,2,3,1,2,5,1.T,1.T,2025-01-06"
    partition_dir = tmp_path / "old" / PRIME.root / "year=2025/month=01/day=06"
    write_files(
        partition_dir, {"data.csv": f"{WITH_TICKER.header}\n{record}\n{record}\n"}
    )

    def run_and_count(command, output_dir):
        main(shlex.split(command.replace("@", f"{tmp_path}/")))
        return spark.read.parquet(str(tmp_path / output_dir)).count()

    facts_dir = "star/fact_market_data"
    assert (
        run_and_count("migrate --lake @old --target @new", "new/_reports/skipped_files")
        == 0
    )
    assert run_and_count("validate --lake @new --target @checked", "checked/clean") == 2
    assert (
        run_and_count(
            "load --lake @new --warehouse @star --run-date 2025-01-15", facts_dir
        )
        == 2
    )
    assert (
        run_and_count("merge-corrections --lake @new --warehouse @star", facts_dir) == 1
    )
    assert run_and_count("refile-facts --warehouse @star", facts_dir) == 1
    assert run_and_count("index-lake --lake @old", "old/_reports/file_index.v1") == 1
    assert run_and_count("compact --lake @old", "old/_compacted/replaced-1") == 1


def test_cleans_and_ingests_recorded_feeds(spark, awkward_dir, tmp_path):
    ticks_path, frames_path = (
        f"{awkward_dir}/{name}.parquet" for name in ("quote_ticks", "provider_frames")
    )
    main(["clean-ticks", "--ticks", ticks_path, "--target", str(tmp_path)])
    tick_ids_df = spark.read.parquet(
        f"{tmp_path}/clean", f"{tmp_path}/quarantine"
    ).select("tick_id")
    assert_matches_sql(
        tick_ids_df, awkward_dir, "SELECT DISTINCT tick_id FROM quote_ticks"
    )
    lake_path = str(tmp_path / "lake")
    for _ in range(2):
        main(
            [
                "land-answers",
                "--frames",
                frames_path,
                "--lake",
                lake_path,
                "--run-date",
                "2025-01-15",
            ]
        )
    assert_matches_sql(
        read_provider_responses(spark, lake_path), awkward_dir, INGEST_PROVIDER_ANSWERS
    )


def test_query_command_writes_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        ["query", "symbol_universe", "--snapshot", awkward_dir, "--output", output_path]
    )
    assert_matches_sql(spark.read.parquet(output_path), awkward_dir, SYMBOL_UNIVERSE)


@pytest.mark.parametrize(
    "command",
    [
        "ingest --lake a",
        "ingest --lake a --ticks b --markets premium",
        "load --lake a --warehouse b --run-date yesterday",
        "query no_such_query --snapshot a",
    ],
)
def test_parser_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())
