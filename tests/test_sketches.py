"""Compare approximate profiles with exact counts, including inputs that exceed sketch capacity."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs.tables import extend_town_sketches
from tallyhouse.operators import sketches
from tallyhouse.plans import profiles
from tallyhouse.schema import COUNT_COLUMNS, FIELDS
from tests.support import expected_rows, read_table_rows


def test_approx_quartiles_are_within_rank_error_bound(spark, any_data):
    groups = defaultdict(list)
    for cell in expected_rows("integer_cells", any_data):
        groups[cell["region"], cell["column_name"]].append(cell["value"])
    rows = profiles.approx_quartiles(spark, any_data).collect()
    assert sorted((row.region, row.column_name) for row in rows) == sorted(groups)
    for row in rows:
        values = sorted(groups[row.region, row.column_name])
        assert row.value_count == len(values)
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            ranks = [rank for rank, value in enumerate(values, 1) if value == row[name]]
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= len(values) / 1000 + 1


def test_approx_quartiles_are_accurate_on_large_input(spark):
    size = 1_000_003
    permuted_cols = (
        F.expr(f"id * 7919 % {size} AS {column}") for column in COUNT_COLUMNS
    )
    typed = spark.range(size).select(F.lit("NORD").alias("region"), *permuted_cols)
    for row in sketches.sketch_quartiles(typed).collect():
        quartiles = [row.q1 / size, row["median"] / size, row.q3 / size]
        assert quartiles == pytest.approx([0.25, 0.5, 0.75], abs=0.001)


def test_approx_distinct_towns_are_within_tolerance(spark, any_data):
    towns = defaultdict(list, {("country", None): []})
    for row in expected_rows("trimmed_returns", any_data):
        for area in (
            [("country", None), ("region", row["region"])] if row["town"] else []
        ):
            towns[area].append((row["province"], row["town"]))
    rows = profiles.approx_distinct_towns(spark, any_data).collect()
    assert Counter((row.area_level, row.region) for row in rows) == Counter(
        towns.keys()
    )
    for row in rows:
        area_towns = towns[row.area_level, row.region]
        assert row.row_count == len(area_towns)
        assert row.distinct_towns == pytest.approx(
            len(set(area_towns)), rel=0.05, abs=2
        )


def test_incremental_town_sketches_match_single_load_estimate(spark, tmp_path):
    def load_and_estimate(folder, start, stop):
        raw = spark.range(start, stop).selectExpr(
            "'N' region", "'A' province", "string(id) town"
        )
        sketches_df = extend_town_sketches(raw, str(tmp_path / folder))
        return (
            sketches.estimate_distinct_towns(sketches_df)
            .filter("area_level = 'country'")
            .first()
        )

    single_load = load_and_estimate("once", 0, 200_000)
    load_and_estimate("twice", 50_000, 200_000)
    overlapping = load_and_estimate("twice", 0, 150_000)
    assert overlapping.row_count == 300_000
    assert (
        overlapping.distinct_towns
        == single_load.distinct_towns
        == pytest.approx(200_000, rel=0.05)
    )


def assert_frequency_estimates(frequent_values, rows):
    exact_counts = Counter(
        (name, row[name]) for row in rows for name in FIELDS if row[name] is not None
    )
    estimates = {
        (row.column_name, row.raw_value): row.estimated_count for row in frequent_values
    }
    assert len(estimates) == len(frequent_values)
    assert all(row.total_rows == len(rows) for row in frequent_values)
    assert {
        value for value, count in exact_counts.items() if count >= len(rows) / 100
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert exact_counts[value] >= len(rows) / 200
        assert abs(estimate - exact_counts[value]) <= len(rows) / 200


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, any_data
):
    frequent_values = profiles.approx_frequent_values(spark, any_data).collect()
    assert_frequency_estimates(
        frequent_values, read_table_rows(any_data, "town_returns")
    )


def test_frequent_values_near_inclusion_and_exclusion_thresholds(spark):
    value_expr = """CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 506 THEN 'bunched'
        WHEN id % 203 = 1 THEN 'rare' ELSE string(id) END"""
    raw = spark.range(50_000).selectExpr(
        *(f"{value_expr} AS {field}" for field in FIELDS)
    )
    frequent_values = sketches.find_frequent_values(raw).collect()
    assert {row.raw_value for row in frequent_values} == {"spread", "bunched"}
    assert_frequency_estimates(frequent_values, raw.toArrow().to_pylist())
