"""Tests for table overwrites, appends and upserts, including recovery from partial writes."""

import pytest
from pyspark.errors import PySparkException

from tallyhouse.jobs import tables
from tallyhouse.jobs.current_returns import CurrentReturns, run_merge_job
from tallyhouse.jobs.stream import store_routes
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.tables import (
    VersionedTable,
    resolve_readable_path,
    replace_table,
)
from tests import worked_example as example
from tests.support import (
    make_registry_page,
    make_return,
    as_line,
    make_df,
    make_returns_df,
)


@pytest.fixture
def regions(spark):
    return make_df(spark, "region string", [("NORD",), ("SUD",)])


def list_subfolders(path):
    return {entry.name for entry in path.iterdir() if entry.is_dir()}


def test_failed_write_preserves_existing_table(spark, tmp_path):
    replace_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(PySparkException):
        replace_table(
            spark.range(3).selectExpr("1 / id AS id"), str(tmp_path), "numbers"
        )
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3
    assert list_subfolders(tmp_path) == {"numbers"}


def test_table_is_readable_after_crash_between_renames(
    spark, tmp_path, crash_before_rename
):
    path = str(tmp_path / "numbers")
    replace_table(spark.range(3), str(tmp_path), "numbers")
    with crash_before_rename("/numbers"):
        replace_table(spark.range(4), str(tmp_path), "numbers")
    assert spark.read.parquet(resolve_readable_path(spark, path)).count() == 4
    replace_table(spark.range(5), str(tmp_path), "numbers")
    assert spark.read.parquet(path).count() == 5
    assert list_subfolders(tmp_path) == {"numbers", "_superseded"}


def test_latest_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch, crash_before_rename
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.commit(spark.range(1), label="first")
    monkeypatch.delattr(Folder, "glob")
    with crash_before_rename("version=1"):
        table.commit(spark.range(2), label="lost")
    assert table.latest().count() == 1
    table.commit(spark.range(3), label="second")
    assert list(map(table.version_of, ["first", "lost", "second"])) == [0, None, 1]
    assert (table.latest().count(), table.all_versions().count()) == (3, 4)


def test_commit_skips_existing_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.latest().count() == 0
    for version, num_rows in [(9, 1), (10, 2), (10, 50)]:
        table.commit(spark.range(num_rows), version)
    assert table.latest().count() == 2
    assert (table.all_versions().count(), table.all_versions(range(10)).count()) == (
        3,
        1,
    )


def test_clean_table_is_overwritten_on_rerun_and_partitioned_by_region(
    spark, tmp_path, regions
):
    for names in (["NORD", "SUD"], ["SUD", "SUD", "SICLIA"]):
        raw = make_returns_df(spark, [make_return(region=name) for name in names])
        tables.store_clean_returns(raw, regions, str(tmp_path))
    assert list_subfolders(tmp_path / "clean_returns") == {
        "region=SUD",
        "region=SICILIA",
    }
    assert (
        spark.read.parquet(str(tmp_path / "clean_returns" / "region=SUD")).count() == 2
    )


def test_rejects_are_partitioned_by_reason(spark, tmp_path):
    returns = [make_return(), make_return(electors="x"), make_return(voters=1)]
    tables.store_quarantine(make_returns_df(spark, returns), str(tmp_path))
    lines = [(i, "a.csv", as_line(row)) for i, row in enumerate(returns)]
    tables.store_strict_rejects(make_df(spark, "return_lines", lines), str(tmp_path))
    assert list_subfolders(tmp_path / "quarantine") == {
        "status=dirty",
        "status=unbalanced",
    }
    assert list_subfolders(tmp_path / "strict_rejects") == {
        "reason=format",
        "reason=rule",
    }


def test_unreadable_registry_pages_are_quarantined(spark, tmp_path):
    valid_page = make_registry_page((1, "Straße", "Alta", "Nord"))
    pages = make_df(
        spark,
        "registry_pages",
        enumerate([valid_page, valid_page[:-1], None, make_registry_page()]),
    )
    towns = tables.store_registered_towns(pages, str(tmp_path))
    assert [tuple(row) for row in towns.collect()] == [
        ("NORD", "ALTA", "STRASSE", 1, 1)
    ]
    quarantined = spark.read.parquet(str(tmp_path / "unreadable_pages"))
    assert dict(quarantined.collect()) == {1: valid_page[:-1], 2: None}


def test_incremental_load_preserves_existing_routes(spark, tmp_path, regions):
    for first_id, provinces in [(100, "BAB"), (1, "DAC")]:
        raw = make_returns_df(
            spark, [make_return(province=name) for name in provinces], first_id
        )
        routes = store_routes(raw, regions, str(tmp_path))
    sorted_routes = routes.orderBy("partition_no").select(
        "partition_no", "province", "row_count"
    )
    assert sorted_routes.collect() == [
        (0, "B", 2),
        (1, "A", 2),
        (2, "D", 1),
        (3, "C", 1),
    ]


@pytest.fixture
def loads(spark):
    initial = [
        make_return(town="A"),
        make_return(town="B"),
        make_return(region="SUD", town="C"),
    ]
    updates = [
        make_return(town="A", electors=2000),
        make_return(town="B", voters=1),
        make_return(town=" "),
    ]
    return make_returns_df(spark, initial, first=1), make_returns_df(
        spark, updates, first=4
    )


def read_current_state(table):
    return {row.town: (row.return_id, row.electors) for row in table.read().collect()}


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merge_is_idempotent_and_order_independent(
    spark, tmp_path, regions, loads, order
):
    table = CurrentReturns(spark, str(tmp_path), regions)
    for load_index in order:
        table.merge(loads[load_index])
    assert table.read().count() == 3
    assert read_current_state(table) == {"A": (4, 2000), "B": (2, 1000), "C": (3, 1000)}
    quarantined = table.set_aside().select("return_id", "town", "status").collect()
    assert sorted(quarantined) == [(5, "B", "unbalanced"), (6, " ", "nameless")]
    assert len(list(tmp_path.glob("current/version=*"))) == 2


def test_small_load_writes_only_delta_rows(spark, tmp_path, regions):
    table = CurrentReturns(spark, str(tmp_path), regions)
    for load_no, num_towns in enumerate([1000, 10, 10, 700], 1):
        load = [
            make_return(town=f"T{town}", electors=1000 * load_no)
            for town in range(num_towns)
        ]
        table.merge(make_returns_df(spark, load, first=10_000 * load_no))
        state = read_current_state(table)
        assert (len(state), state["T0"][1], state["T999"][1]) == (
            1000,
            1000 * load_no,
            1000,
        )
    rows_per_version = (
        spark.read.parquet(str(tmp_path / "current")).groupBy("version").count()
    )
    assert dict(rows_per_version.collect()) == {0: 1000, 1: 10, 2: 10, 3: 1000}


def test_merge_rejects_existing_id_with_conflicting_content(
    spark, tmp_path, regions, loads
):
    table = CurrentReturns(spark, str(tmp_path), regions)
    table.merge(loads[0])
    with pytest.raises(ValueError, match="return_id 1 was merged before"):
        table.merge(make_returns_df(spark, [make_return(town="A", electors=2000)]))
    assert read_current_state(table)["A"] == (1, 1000)


def test_ids_increase_across_loads_so_recount_supersedes_original(spark, tmp_path):
    registry = example.write_registry(tmp_path / "registry.json")
    data_dir = str(tmp_path / "data")
    for name, electors in [("night", 1000), ("dawn", 2000), ("night", 1000)]:
        lines = [
            as_line(make_return(electors=electors)),
            as_line(make_return(town=name, voters=1)),
        ]
        input_path = example.write_delivery(tmp_path / f"{name}.csv", lines)
        tables.load_dataset(spark, input_path, registry, data_dir)
        merged = run_merge_job(
            spark, f"{data_dir}/town_returns.parquet", registry, data_dir
        )
    assert merged.select("return_id", "electors").collect() == [(3, 2000)]
    quarantined = spark.read.parquet(f"{data_dir}/set_aside").select(
        "return_id", "town"
    )
    assert sorted(quarantined.collect()) == [(2, "night"), (4, "dawn")]


def test_interrupted_merge_can_be_retried(
    spark, tmp_path, regions, loads, crash_before_rename
):
    table = CurrentReturns(spark, str(tmp_path), regions)
    table.merge(loads[0])
    with crash_before_rename("current/version=1"):
        table.merge(loads[1])
    assert read_current_state(table)["A"] == (1, 1000)
    table.merge(loads[1])
    assert read_current_state(table)["A"] == (4, 2000)
    assert table.set_aside().count() == 2
