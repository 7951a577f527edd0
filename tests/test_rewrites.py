"""Tests that fact rewrite jobs neither lose nor duplicate rows when interrupted at any stage."""

import shutil
from functools import partial

import pytest

from barhouse import schemas
from barhouse.plans import corrections, load, upkeep
from barhouse.sources.journal import JournalEntry
from barhouse.sources.warehouse import (
    Dimension,
    PartitionedTable,
    UnfinishedRewriteError,
)
from tests.building import (
    LOAD_TIME,
    RUN_DATE,
    TYPED_RAW,
    make_fact,
    read_files,
    make_dataframe,
    make_instrument,
    make_raw_bar,
)
from tests.comparing import collect_sorted_rows
from tests.failing import stopping_after, stopping_before

# Key 2 is both a merge source and a merge target, and the last fact is in the wrong day partition.
INSTRUMENTS = [
    make_instrument(1, "A"),
    make_instrument(2, "A"),
    make_instrument(2, "B"),
    make_instrument(3, "B"),
]
FACTS = [
    make_fact(1, "2025-01-01 09:00", 1.0),
    make_fact(2, "2025-01-02 09:00", 2.0),
    make_fact(3, "2025-01-02 09:00", 3.0),
    make_fact(1, "2025-01-02 10:00", 4.0, day=3),
]


def merge(warehouse):
    revision = make_dataframe(
        warehouse.spark,
        TYPED_RAW,
        [make_raw_bar("A", "2025-01-02 10:00:00", close=5.0)],
    )
    return corrections.merge_corrections(revision, warehouse, LOAD_TIME)


# Expected (close, instrument key, partition day) rows after each job.
EXPECTED_FACTS = {
    merge: [(1.0, 1, 1), (2.0, 2, 2), (3.0, 3, 2), (5.0, 1, 2)],
    upkeep.merge_duplicate_keys: [(1.0, 1, 1), (2.0, 1, 2), (3.0, 2, 2), (4.0, 1, 3)],
    upkeep.refile_facts: [(1.0, 1, 1), (2.0, 2, 2), (3.0, 3, 2), (4.0, 1, 2)],
}
FAILURE_POINTS = {
    "while staging": partial(stopping_before, owner=JournalEntry, name="open"),
    "inside the commit": partial(stopping_after, owner=JournalEntry, name="open"),
    "before emptying": partial(stopping_before, owner=PartitionedTable, name="_empty"),
    "before closing": partial(stopping_before, owner=JournalEntry, name="close"),
}


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.dim_instrument.append(
        make_dataframe(spark, schemas.DIM_INSTRUMENT, INSTRUMENTS)
    )
    warehouse.facts.write(make_dataframe(spark, schemas.FACTS, FACTS))
    return warehouse


def collect_stored_facts(warehouse):
    return sorted(
        collect_sorted_rows(
            warehouse.facts.read().select("close", "instrument_key", "day")
        )
    )


@pytest.mark.parametrize("stop", FAILURE_POINTS)
@pytest.mark.parametrize("job", EXPECTED_FACTS)
def test_rerun_recovers_from_failure_despite_intervening_writes(
    spark, stocked, monkeypatch, job, stop
):
    table = stocked.facts
    expected = EXPECTED_FACTS[job]
    unaffected_files = read_files(table.location(), "day=1/part-*")
    with FAILURE_POINTS[stop](monkeypatch):
        job(stocked)
    if stop == "inside the commit":
        shutil.rmtree(
            f"{table.location()}/instrument_type=stock/year=2025/month=1/day=2"
        )

    new_facts = make_dataframe(
        spark, schemas.FACTS, [make_fact(9, "2025-01-02 11:00", 9.0)]
    )
    if stop == "while staging":
        table.write(new_facts, "append")
        expected = [*expected, (9.0, 9, 2)]
    else:
        bars = make_dataframe(
            spark, TYPED_RAW, [make_raw_bar("A", "2025-01-06", folder="2025-01-02")]
        )
        run_weekly_load = partial(load.weekly_load, bars, stocked, RUN_DATE, LOAD_TIME)
        for write in (
            partial(table.write, new_facts),
            partial(table.append_once, new_facts, "a"),
            run_weekly_load,
        ):
            with pytest.raises(UnfinishedRewriteError):
                write()
    job(stocked)
    table.check_writable()
    assert collect_stored_facts(stocked) == expected
    assert (
        unaffected_files
        and unaffected_files.items() <= read_files(table.location()).items()
    )


@pytest.mark.parametrize("job", EXPECTED_FACTS)
def test_second_run_writes_no_facts_or_dimensions(stocked, monkeypatch, job):
    job(stocked)
    files_before = read_files(stocked.facts.location())
    monkeypatch.delattr(Dimension, "add_version")
    job(stocked)
    assert read_files(stocked.facts.location()) == files_before


def test_repair_jobs_report_moved_and_rekeyed_facts(stocked):
    [(instrument_type, old_partition, new_partition, n_facts)] = upkeep.refile_facts(
        stocked
    ).collect()
    assert (instrument_type, old_partition.day, new_partition.day, n_facts) == (
        "stock",
        3,
        2,
        1,
    )
    assert collect_sorted_rows(upkeep.merge_duplicate_keys(stocked)) == [
        (2, 1, 1),
        (3, 2, 1),
    ]
    assert upkeep.merge_duplicate_keys(stocked).isEmpty()
    instruments = stocked.dim_instrument.read().select("instrument_key", "symbol")
    assert collect_sorted_rows(instruments) == [(1, "A"), (2, "B")]
