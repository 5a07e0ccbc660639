"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.messages import encode
from tallyhouse.operators.recovery import get_recovered_returns, tally
from tallyhouse.operators.routing import ROUTE_SCHEMA
from tallyhouse.operators.validation import classify_returns
from tallyhouse.plans import cleaning, inputs, places, plausibility, profiles, repairs
from tallyhouse.workspace import broadcast_if_small, new_scratch_path, get_shared_folder
from tests.support import make_return, make_df, make_returns_df


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_status_filter_does_not_reparse_counts(spark, tiny_data, plan_of):
    unfiltered_plan = plan_of(cleaning.classify_returns(spark, tiny_data))
    filtered_plan = plan_of(plausibility.no_spoilt_ballot_towns(spark, tiny_data))
    assert filtered_plan.count("RLIKE") == unfiltered_plan.count("RLIKE") == 12
    assert "Exchange" not in filtered_plan
    assert "Python" not in filtered_plan


@pytest.mark.parametrize("query", [repairs.recover_returns, profiles.junk_token_rows])
def test_small_lookup_joins_avoid_shuffle(spark, tiny_data, plan_of, query):
    assert "Exchange hashpartitioning" not in plan_of(query(spark, tiny_data))


def encoded_returns(spark, data_dir):
    routes_df = make_df(spark, ROUTE_SCHEMA, [("NORD", "ALTA", "NORD", 0, 1)])
    return encode(
        inputs.load_trimmed_returns(spark, data_dir), broadcast_if_small(routes_df)
    )


@pytest.mark.parametrize(
    "query",
    [repairs.recover_returns, places.reconcile_feeds, encoded_returns],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, tiny_data, plan_of, configure, query
):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(query(spark, tiny_data), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of, configure):
    configure({"spark.tallyhouse.broadcastBytes": "10000"})
    for width, join_strategy in {
        10: "BroadcastHashJoin",
        2000: "SortMergeJoin",
    }.items():
        lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
        assert join_strategy in plan_of(
            spark.range(100).join(broadcast_if_small(lookup_df), "id")
        )


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(
    spark, plan_of, configure, as_if_large
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    ids_df = spark.range(0, 90_000, 1, 8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "md5(string(id)) AS text"
    )
    joined_df = skewed_df.join(
        broadcast_if_small(spark.range(90_000).groupBy("id").count()), "id", "left"
    )
    joined_df.toArrow()
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


def test_tally_aggregates_rows_needing_the_same_imputation(spark):
    returns = [
        make_return(town=f"T{i}", voters_m=i, electors=electors)
        for i in range(1, 200)
        for electors in (1000 + i, f"{1000 + i}x", None)
    ]
    assert tally(classify_returns(make_returns_df(spark, returns))).count() == 3


def test_recovery_reads_each_return_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(value):
        read_count.add(1)
        return value

    raw_df = make_returns_df(
        spark, [make_return(), *[make_return(electors=None)] * 2]
    ).drop("return_id")
    instrumented_df = raw_df.withColumn(
        "voters", F.udf(count_read).asNondeterministic()("voters")
    )
    assert [
        row.electors
        for row in get_recovered_returns(classify_returns(instrumented_df)).collect()
    ] == [1000, 1000]
    assert read_count.value == 3


def test_scratch_paths_are_unique_and_under_shared_directory(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark)
    )
