"""The operators that split big groups, on inputs shaped to strain them."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import spelling
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.ordering import (
    TOP_K_ROWS,
    page,
    rank_descending,
    add_running_totals,
)
from tallyhouse.operators.regions import find_nearest_regions
from tallyhouse.operators.statistics import describe_frequencies, count_frequencies
from tallyhouse.plans import inputs, places, plausibility, repairs
from tests import brute_force
from tests.support import (
    make_registry_page,
    make_return,
    assert_same_rows,
    expected_rows,
    make_df,
    assign_return_ids,
    write_dataset,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def skewed(rng):
    return [(rng.choice("HHHHAB"), rng.randrange(-300, 300)) for _ in range(3000)] + [
        ("C", 5)
    ]


def test_running_totals_spread_a_hot_group_over_slices(spark, skewed):
    counted = count_frequencies(
        make_df(spark, "key string, value bigint", skewed), ["key"]
    )
    rows = add_running_totals(counted, ["key"], ["value"], ["frequency"]).collect()
    assert len({row.slice for row in rows if row.key == "H"}) >= 3
    for row in rows:
        values = [value for key, value in skewed if key == row.key]
        assert row.frequency_before == sum(value < row.value for value in values)
        assert row.frequency_total == len(values)


def test_statistics_match_numpy_even_far_from_zero(spark, skewed):
    rows = [(key, value + 10**12) for key, value in skewed]
    counted = count_frequencies(
        make_df(spark, "key string, value bigint", rows), ["key"]
    )
    for row in describe_frequencies(counted, ["key"]).collect():
        values = [value for key, value in rows if key == row.key]
        assert [row.q1, row["median"], row.q3] == list(
            np.quantile(values, [0.25, 0.5, 0.75])
        )
        assert row.stddev == (
            pytest.approx(np.std(values, ddof=1)) if values[1:] else None
        )


def test_ties_share_a_rank_and_null_has_none(spark):
    table = make_df(spark, "value double", zip([3.0, 1.0, None, 3.0, 2.0]))
    ranks = rank_descending(table, [], "value", "rank").collect()
    assert len(ranks) == 5
    assert dict(ranks) == {3.0: 1, 2.0: 3, 1.0: 4, None: None}


@pytest.mark.parametrize("offset", [0, TOP_K_ROWS - 3, TOP_K_ROWS + 97])
def test_shallow_and_deep_pages(spark, offset):
    ids = range(0, 3 * (TOP_K_ROWS + 99), 3)
    rows = page(spark.range(ids.start, ids.stop, ids.step), "id", offset, 3).collect()
    assert sorted(rows) == list(enumerate(ids))[offset : offset + 3]


def test_components_of_a_long_chain_a_star_and_a_pair(spark, rng):
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (-1, -2),
    ]
    groups = {}
    for row in connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    ).collect():
        groups.setdefault(row.component, []).append(row.vertex)
    expected = [[-2, -1], list(range(300)), list(range(1000, 1200))]
    assert sorted(map(sorted, groups.values())) == expected


def test_slips_are_found_among_dense_and_very_long_names(spark, tmp_path, rng):
    def names(count):
        return ["".join(rng.choices("ABÈ", k=rng.randint(1, 7))) for _ in range(count)]

    long_name = "".join(rng.choices("AB", k=13_000))
    slips = itertools.product((0, 6500), ("", "C"))
    slipped = [long_name[:at] + typed + long_name[at + 1 :] for at, typed in slips]
    records = [(1, name, "Alta", "Nord") for name in [*names(150), long_name]]
    data_dir = write_dataset(
        tmp_path,
        town_returns=assign_return_ids(
            make_return(town=t) for t in [*names(150), *slipped, long_name + "C"]
        ),
        registry_pages=[(1, make_registry_page(*records))],
    )
    for query in (places.match_misspelt_towns, places.town_spelling_groups):
        expected = list(getattr(brute_force, query.__name__)(data_dir))
        assert_same_rows(query(spark, data_dir), expected)


def test_names_that_only_resemble_each_other_leave_no_positions_to_shuffle(spark):
    # Made up for the test: all names are two slips apart, except for the first and the last.
    towns = [f"BORGO {letter * 2} DI SOPRA" for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    towns.append("BORGO AA DI SOPRO")
    rows = [("ALTA", town, vertex) for vertex, town in enumerate(towns)]
    names = make_df(spark, "province string, town string, vertex bigint", rows)
    slips = spelling._generate_masked_positions(names, side="vertex").select(
        "town", "before", "after"
    )
    assert sorted(slips.collect()) == [
        ("BORGO AA DI SOPRA", "BORGO AA DI SOPR", ""),
        ("BORGO AA DI SOPRO", "BORGO AA DI SOPR", ""),
    ]


def test_even_a_name_that_fills_a_task_is_shuffled_only_once(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(spelling, "_TASK_BYTES", 5000)
    rows = [("ALTA", "A" * length, length) for length in (1, 12, 5000)]
    names = make_df(spark, "province string, town string, vertex bigint", rows)
    spelling._generate_masked_positions(names, side="vertex").explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_names_that_share_a_half_spread_over_tasks_and_keep_their_slips(
    spark, tmp_path, rng, monkeypatch
):
    monkeypatch.setattr(spelling, "_TASK_BYTES", 20_000)
    # Made up for the test: numbered districts that differ only in their last few characters.
    towns = [f"SEZIONE {number}" for number in rng.sample(range(20_000), 400)]
    data_dir = write_dataset(
        tmp_path,
        town_returns=assign_return_ids(
            make_return(town=town) for town in [*towns, *towns[::7]]
        ),
        registry_pages=[
            (1, make_registry_page(*((1, town, "Alta", "Nord") for town in towns[::2])))
        ],
    )
    for query in (places.match_misspelt_towns, places.town_spelling_groups):
        expected = list(getattr(brute_force, query.__name__)(data_dir))
        assert_same_rows(query(spark, data_dir), expected)

    rows = [("ALTA", f"SEZIONE {number}", number) for number in range(100, 1000)]
    names = make_df(spark, "province string, town string, vertex bigint", rows)
    slips = spelling._generate_masked_positions(names, side="vertex")
    loads = dict(slips.groupBy(F.spark_partition_id()).count().collect()).values()
    assert sum(loads) == 3 * len(rows)
    assert max(loads) < sum(loads) / 4


def test_nearest_regions_do_not_depend_on_the_blocks(spark, awkward_data):
    trimmed = inputs.load_trimmed_returns(spark, awkward_data)
    regions = inputs.load_regions(spark, awkward_data)
    expected = list(brute_force.nearest_region_names(awkward_data))
    assert_same_rows(
        find_nearest_regions(trimmed, regions, names_per_block=2), expected
    )


def test_nearest_donors_among_many_ties(spark, tmp_path, rng):
    def a_row():
        voters = rng.choice([50] * 20 + list(range(20, 90, 2)))
        yes = rng.randint(1, 19)
        votes = rng.choice([(yes, voters - yes)] * 2 + [(None, None)])
        voters += 0 if votes[0] else rng.randint(0, 1)
        return make_return(
            (100, 50, voters, 9, *votes, 0, 0, 0), province=rng.choice("AAAAAAAB")
        )

    data_dir = write_dataset(
        tmp_path, town_returns=assign_return_ids(a_row() for _ in range(400))
    )
    expected = expected_rows("similar_town_imputation", data_dir)
    assert_same_rows(repairs.similar_town_imputation(spark, data_dir), expected)


def test_trimming_goes_on_while_one_outlier_hides_the_next(spark, tmp_path, rng):
    returns = [
        make_return(province=name, voters=rng.randint(600, 800))
        for name in "ABCDEF" * 40
    ]
    returns += [make_return(province="A", voters=10**power) for power in range(4, 16)]
    returns += [make_return(province="SAME", electors=3, voters=1)] * 30
    data_dir = write_dataset(tmp_path, town_returns=assign_return_ids(returns))
    expected = list(brute_force.iterative_outlier_trimming(data_dir))
    assert max(row["rounds"] for row in expected) == 12
    assert_same_rows(plausibility.iterative_outlier_trimming(spark, data_dir), expected)
