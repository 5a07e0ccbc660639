"""Property-based tests for invariants that must hold for any batch of election returns."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.rounding import unrounded
from tallyhouse.jobs.batch import validate_and_aggregate_returns
from tallyhouse.operators.recovery import attempt_recovery
from tallyhouse.operators.recovery_reports import build_recovered_report
from tallyhouse.operators.reports import RATIOS, build_report
from tallyhouse.operators.validation import classify_returns, filter_clean
from tallyhouse.schema import COUNT_COLUMNS
from tests.awkward import EDGE_CASE_CELLS
from tests.support import make_return, assert_same_rows, make_returns_df, collect_rows

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


@st.composite
def returns(draw):
    """Generate a return with consistent totals, then replace up to two counts with edge cases."""
    ballots = draw(st.lists(st.integers(0, 400), min_size=5, max_size=5))
    voters = sum(ballots)
    electors = voters + draw(st.integers(0, 400))
    overrides = st.dictionaries(
        st.sampled_from(COUNT_COLUMNS), st.sampled_from(EDGE_CASE_CELLS), max_size=2
    )
    return make_return(
        (electors, electors // 2, voters, voters // 2, *ballots),
        region=draw(st.sampled_from("NS")),
        province=draw(st.sampled_from("ABC")),
        **draw(overrides),
    )


deliveries = st.lists(returns(), min_size=20, max_size=40)


@few_examples
@given(deliveries)
def test_every_return_is_clean_or_has_one_recovery_outcome(spark, batch):
    classified_df = classify_returns(make_returns_df(spark, batch))
    result_dfs = (filter_clean(classified_df), attempt_recovery(classified_df))
    ids = [
        row.return_id for df in result_dfs for row in df.select("return_id").collect()
    ]
    assert sorted(ids) == list(range(1, len(batch) + 1))


@few_examples
@given(deliveries)
def test_ballot_shares_of_clean_returns_sum_to_one(spark, batch):
    clean_df = filter_clean(classify_returns(make_returns_df(spark, batch)))
    for row in build_report(clean_df, rounding=unrounded).collect():
        assert sum(row[name] for name in RATIOS if name != "turnout") == pytest.approx(
            1
        )


@few_examples
@given(deliveries)
def test_aggregate_recovery_matches_row_level_recovery(spark, batch):
    raw_df = make_returns_df(spark, batch * 3)
    classified_df = classify_returns(raw_df)
    recovered_df = attempt_recovery(classified_df).filter("outcome = 'recovered'")
    combined_df = filter_clean(classified_df).unionByName(
        recovered_df, allowMissingColumns=True
    )
    report_df = build_recovered_report(
        validate_and_aggregate_returns(raw_df.repartition(3, "voters"))
    )
    assert_same_rows(
        report_df.drop("clean_rows", "recovered_rows"),
        collect_rows(build_report(combined_df)),
    )
