"""Tests for record recovery and the quality gate, using hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs.batch import validate_and_aggregate_returns
from tallyhouse.operators.recovery import attempt_recovery, get_recovered_returns
from tallyhouse.operators.recovery_reports import gate
from tallyhouse.operators.validation import classify_returns
from tallyhouse.schema import COUNT_COLUMNS
from tallyhouse.sources.return_files import read_returns
from tests import worked_example as example
from tests.support import make_return, make_returns_df


@pytest.fixture
def classified(spark, tmp_path):
    return classify_returns(
        read_returns(spark, example.write_delivery(tmp_path / "night.csv"))
    )


def test_repairs_are_applied_sequentially(classified):
    rows = get_recovered_returns(classified).select("town", *COUNT_COLUMNS).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == example.RECOVERED


def test_male_voters_can_be_imputed_from_electors(classified):
    recovered = get_recovered_returns(classified, male_voter_basis="electors")
    assert recovered.filter("town = 'T13'").first().voters_m == 625
    with pytest.raises(ValueError, match="male_voter_basis"):
        get_recovered_returns(classified, male_voter_basis="ballots")


def test_missing_ratio_only_fails_rows_that_need_it(spark):
    returns = [
        make_return(town="NEEDS", electors=None),
        make_return(town="MANAGES", electors="10x00"),
    ]
    attempted = attempt_recovery(classify_returns(make_returns_df(spark, returns)))
    outcomes = dict(attempted.select("town", "outcome").collect())
    assert outcomes == {"NEEDS": "no_ratio", "MANAGES": "recovered"}


@pytest.mark.parametrize(("total_rows", "is_open"), [(20_000, True), (20_001, False)])
def test_gate_opens_when_rounded_loss_ratio_reaches_threshold(
    spark, total_rows, is_open
):
    returns = [make_return(electors="10x00")] + [make_return()] * (total_rows - 1)
    assert (
        gate(validate_and_aggregate_returns(make_returns_df(spark, returns)))
        .first()
        .gate_open
        is is_open
    )


def test_gate_stays_closed_when_no_rows_are_recovered(spark):
    result = gate(
        validate_and_aggregate_returns(
            make_returns_df(spark, [make_return(), make_return(voters=1)])
        )
    ).first()
    assert (result.loss_ratio, result.gate_open) == (0.5, False)


def test_built_in_rules_take_precedence_over_custom_rules(spark):
    returns = [
        make_return(),
        make_return(electors=5),
        make_return(electors=5, voters_m=0),
    ]
    rules = {"overfull": F.col("voters") > F.col("electors")}
    rows = (
        classify_returns(make_returns_df(spark, returns), rules)
        .orderBy("return_id")
        .collect()
    )
    assert [row.status for row in rows] == ["clean", "overfull", "zero"]
