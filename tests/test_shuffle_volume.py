"""Tests for operator shuffle volume and the correctness of shuffle optimisations on edge cases.

All names and figures are synthetic.
"""

import itertools
import random
import string

import pytest

from tallyhouse.operators import consolidation, outliers, spelling
from tallyhouse.operators.statistics import describe_frequencies, count_frequencies
from tallyhouse.plans import inputs, places, plausibility
from tallyhouse.sources.datasets import read_table
from tests import brute_force
from tests.support import (
    make_message,
    make_registry_page,
    make_payload,
    make_return,
    assert_same_rows,
    expected_rows,
    make_df,
    assign_return_ids,
    write_dataset,
)


@pytest.fixture
def shuffled_rows(spark, monkeypatch, configure):
    """Return a function that executes a DataFrame and counts the shuffle records written.

    The count includes earlier checkpoints. If columns are given, only exchanges whose schema
    contains all of them are counted.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def count_shuffled_rows(df, *columns):
        df.collect()
        return sum(
            exchange.metrics().apply("shuffleRecordsWritten").value()
            for executed_df in [*checkpointed_dfs, df]
            for exchange in find_exchanges(
                executed_df._jdf.queryExecution().executedPlan()
            )
            if set(columns) <= set(exchange.schema().fieldNames())
        )

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return count_shuffled_rows


def find_exchanges(plan):
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        yield from find_exchanges(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from find_exchanges(plan.plan())
    elif name == "Exchange":
        yield plan
    for i in range(children.size()):
        yield from find_exchanges(children.apply(i))


def make_random_names(count):
    rng = random.Random(5)
    return ["".join(rng.choices(string.ascii_uppercase, k=12)) for _ in range(count)]


def make_registry(towns):
    return [(1, make_registry_page(*((1, town, "Alta", "Nord") for town in towns)))]


def test_name_corrections_do_not_reshuffle_registered_towns(
    spark, tmp_path, shuffled_rows, monkeypatch
):
    towns = make_random_names(500)
    data_dir = write_dataset(
        tmp_path,
        town_returns=assign_return_ids(
            make_return(town=town) for town in [*towns, towns[0] + "X"]
        ),
        registry_pages=make_registry(towns),
    )
    # Precompute the fuzzy matches to measure only the shuffle added by consolidation.
    proposals = places.match_misspelt_towns(spark, data_dir).checkpoint()
    monkeypatch.setattr(consolidation, "propose_registered_names", lambda *_: proposals)
    baseline_count = shuffled_rows(proposals)

    feeds = ("town_returns", "return_lines", "return_messages", "topic_partitions")
    validated = consolidation.validate_feeds(
        *(read_table(spark, data_dir, table) for table in feeds)
    )
    results = consolidation.final_results(
        validated, inputs.load_registry_records(spark, data_dir)
    )
    assert 2 * len(towns) <= shuffled_rows(results) - baseline_count < 2.1 * len(towns)


def test_corrections_merge_with_reported_unreported_and_edge_case_towns(
    spark, tmp_path
):
    towns = [
        "Borgo",
        "Borgo",
        "Borga",
        "Borg",
        "Porta",
        "Portoo",
        "Villa",
        "Vill",
        "Villa",
    ]
    towns += ["Rivo", "Lontano", None, ""]
    returns = [
        make_return(town=town, electors=1000 + i) for i, town in enumerate(towns)
    ]
    returns += [
        make_return(province=None, region=None, town=town)
        for town in ("Lago", "Laga", "X")
    ]
    records = [
        (1, town, "Alta", "Nord")
        for town in ("Borgo", "Borgo", "Villa", "Riva", "Rive")
    ]
    records += [
        (2, "Porto", "Alta", None),
        (3, "Lago", None, None),
        (4, None, "Alta", "Nord"),
    ]
    data_dir = write_dataset(
        tmp_path,
        town_returns=assign_return_ids(returns) * 2,
        return_messages=[make_message(99, make_payload(town="Porto", electors=3000))],
        topic_partitions=[("NORD", 0)],
        registry_pages=[(1, make_registry_page(*records)), (2, None)],
    )
    expected = list(brute_force.consolidate_feeds(data_dir))
    assert_same_rows(places.consolidate_feeds(spark, data_dir), expected)


@pytest.mark.parametrize("registered, reported", [(500, 10), (10, 500)])
@pytest.mark.parametrize("provinces, copies", [(510, 1), (1, 2)])
def test_only_smaller_join_side_is_replicated_across_name_lengths(
    spark, shuffled_rows, registered, reported, provinces, copies
):
    rows = [
        (f"P{i % provinces}", town) for i, town in enumerate(make_random_names(510))
    ]
    registry_df = make_df(spark, "province string, town string", rows[:registered])
    reported_df = make_df(spark, "province string, town string", rows[-reported:])
    proposals = spelling.propose_registered_names(reported_df, registry_df)
    assert shuffled_rows(proposals, "town", "lane") == copies * (500 + 3 * 10)


@pytest.mark.parametrize("registered, reported", [(900, 150), (150, 900)])
def test_fuzzy_matching_handles_edge_cases_with_either_join_side_larger(
    spark, tmp_path, monkeypatch, registered, reported
):
    # With these thresholds, names of common lengths are split in half; the rest are left unsplit.
    monkeypatch.setattr(spelling, "_TASK_BYTES", 100_000)
    monkeypatch.setattr(spelling, "_LARGEST_WHOLE_SHARE", 1)
    rng = random.Random(7)

    def make_places(count):
        towns = [
            "".join(rng.choices("ABÈ𐐀", k=rng.randint(1, 6))) for _ in range(count)
        ]
        return [
            (town, rng.choice(["Alta"] * 4 + [None])) for town in [*towns, "", None]
        ]

    returns = [
        make_return(town=town, province=province)
        for town, province in make_places(reported)
    ]
    data_dir = write_dataset(
        tmp_path,
        town_returns=assign_return_ids(returns) * 2,
        registry_pages=[
            (
                1,
                make_registry_page(
                    *((1, *place, "Nord") for place in make_places(registered))
                ),
            )
        ],
    )
    expected = list(brute_force.match_misspelt_towns(data_dir))
    assert_same_rows(places.match_misspelt_towns(spark, data_dir), expected)


def test_only_ratios_near_quartiles_are_shuffled_unbinned(spark, shuffled_rows):
    num_returns = 100_000
    clean = spark.range(1, num_returns, numPartitions=2).selectExpr(
        "id AS return_id",
        "'ALTA' AS province",
        f"{num_returns} AS electors",
        "id AS voters",
        "pmod(hash(id), id) AS votes_yes",
    )
    assert shuffled_rows(outliers.find_iqr_outliers(clean)) < num_returns / 10


def test_binning_preserves_exact_quartiles(spark, as_if_large):
    rng = random.Random(11)
    samplers = {
        "spread": rng.random,
        "one bin": lambda: 0.5 + rng.random() / 10**6,
        "edges": lambda: rng.randint(254, 258) / 512,
        "beyond": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-4, 18),
        "gaps": lambda: rng.choice([None, rng.random()]),
    }
    groups = itertools.product(samplers, [*range(1, 12), 1000])
    rows = [
        (f"{kind} {size}", samplers[kind]())
        for kind, size in groups
        for _ in range(size)
    ]
    values = make_df(spark, "key string, value double", rows)
    keys = ["key"]
    binned, unbinned = (
        sorted(
            describe_frequencies(freq_df, keys)
            .select("key", "value_count", "q1", "q3")
            .collect()
        )
        for freq_df in (
            outliers._compute_quantile_frequencies(values, keys, [0.25, 0.75]),
            count_frequencies(values, keys),
        )
    )
    assert binned == unbinned


def test_outlier_detection_handles_missing_provinces_duplicates_and_invalid_counts(
    spark, tmp_path
):
    returns = [
        make_return(province=province, electors=electors)
        for province in ("ALTA", None, " ")
        for electors in (*range(990, 1010), 0, 1, 700, 10**18, None)
    ]
    returns += [make_return(votes_yes=-20, votes_no=700), make_return(province="SOLA")]
    data_dir = write_dataset(tmp_path, town_returns=assign_return_ids(returns) * 2)
    expected = expected_rows("province_outliers", data_dir)
    assert len(expected) == 20
    assert_same_rows(plausibility.province_outliers(spark, data_dir), expected)
