"""Tests for the ML models: held-out accuracy, data leakage, reproducibility and persistence."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models.area_regression import AreaRegression
from tallyhouse.models.clusters import FEATURES, TownClusters
from tallyhouse.models.imputation import ElectorsImputer, VoteSplitImputer
from tallyhouse.plans import inputs, learning
from tallyhouse.schema import BALLOT_COLUMNS
from tests.support import (
    make_return,
    assert_same_rows,
    expected_rows,
    assign_return_ids,
    collect_rows,
    write_dataset,
)


def assign_splits(data_dir, has_label, needs_imputation):
    for row in expected_rows("classify_returns", data_dir):
        if row["status"] == "clean" and has_label(row):
            yield "train" if row["return_id"] % 5 else "test", row
        elif (row["voters"] or 0) > 0 and needs_imputation(row):
            yield "impute", row


def fit_province_baseline(split_rows, numerator_col, denominator_col):
    """Return a baseline predictor that maps a row to its province's ratio in the training set."""
    numerators, denominators = Counter(), Counter()
    for split, row in split_rows:
        for area in (row["province"], None) if split == "train" else ():
            numerators[area] += row[numerator_col]
            denominators[area] += row[denominator_col]
    ratios = {area: numerators[area] / denominators[area] for area in denominators}
    return lambda row: ratios.get(row["province"], ratios[None])


def electors_splits(data_dir):
    def has_valid_turnout(row):
        return row["electors"] >= row["voters"]

    return list(
        assign_splits(data_dir, has_valid_turnout, lambda row: row["electors"] is None)
    )


def vote_splits(data_dir):
    return list(
        assign_splits(
            data_dir, lambda r: True, lambda r: r["votes_yes"] is r["votes_no"] is None
        )
    )


def predictions_by_id(predictions_df, split_rows):
    rows = predictions_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (row["return_id"], s) for s, row in split_rows
    )
    return {row[0]: row[2] for row in rows}


def test_predicted_electors_are_finite_and_at_least_voters(spark, any_data):
    split_rows = electors_splits(any_data)
    predicted = predictions_by_id(
        learning.learned_electors(spark, any_data), split_rows
    )
    assert all(
        row["voters"] <= predicted[row["return_id"]] < math.inf for _, row in split_rows
    )


def test_predicted_yes_shares_are_between_zero_and_one(spark, any_data):
    split_rows = vote_splits(any_data)
    predicted = predictions_by_id(
        learning.learned_vote_split(spark, any_data), split_rows
    )
    assert all(0 <= share <= 1 for share in predicted.values())


def assert_beats_baseline(spark, output_dir, errors):
    model_error, baseline_error = np.mean(np.abs(errors), axis=0)
    assert model_error < 0.8 * baseline_error
    saved_metrics = spark.read.parquet(str(output_dir / "test_errors")).first()
    assert saved_metrics == pytest.approx((len(errors), model_error, baseline_error))


def test_electors_model_beats_province_turnout_baseline(spark, tiny_data, tmp_path):
    split_rows = electors_splits(tiny_data)
    result = learning.learned_electors(spark, tiny_data, str(tmp_path))
    predicted = predictions_by_id(result, split_rows)
    baseline_turnout = fit_province_baseline(split_rows, "voters", "electors")
    errors = [
        np.log([predicted[row["return_id"]], row["voters"] / baseline_turnout(row)])
        - np.log(row["electors"])
        for split, row in split_rows
        if split == "test"
    ]
    assert_beats_baseline(spark, tmp_path, errors)


def test_vote_split_model_beats_province_share_baseline(spark, tiny_data, tmp_path):
    split_rows = vote_splits(tiny_data)
    result = learning.learned_vote_split(spark, tiny_data, str(tmp_path))
    predicted = predictions_by_id(result, split_rows)
    baseline = fit_province_baseline(split_rows, "votes_yes", "voters")
    errors = [
        np.array([predicted[row["return_id"]], baseline(row)])
        - row["votes_yes"] / row["voters"]
        for split, row in split_rows
        if split == "test"
    ]
    assert_beats_baseline(spark, tmp_path, errors)


@pytest.mark.parametrize(
    ("imputer", "hidden"),
    [
        (ElectorsImputer(), ("electors", "electors_m")),
        (VoteSplitImputer(), BALLOT_COLUMNS),
    ],
)
def test_predictions_ignore_held_out_labels_and_row_order(
    spark, tiny_data, imputer, hidden
):
    classified = inputs.load_classified_returns(spark, tiny_data)
    held_out = "return_id % 5 = 0 AND electors >= voters"
    perturbed = {name: F.expr(f"IF({held_out}, {name} * 3, {name})") for name in hidden}
    original = imputer.train(classified).predictions
    retrained = imputer.train(
        classified.withColumns(perturbed).repartition(7, "town")
    ).predictions
    assert_same_rows(retrained, collect_rows(original), tolerance=1e-8)


def test_saved_model_scores_new_data(spark, tiny_data, tmp_path):
    predictions = learning.learned_electors(spark, tiny_data, str(tmp_path))
    model = AreaRegression.load(spark, str(tmp_path / "model"))
    typed = inputs.load_typed_returns(spark, tiny_data)
    scored = (
        ElectorsImputer().score(model, typed).select("return_id", "predicted_electors")
    )
    assert set(predictions.drop("split").collect()) <= set(scored.collect())

    unseen_area_df = typed.where("voters > 0").withColumns(
        {"region": F.lit("X"), "province": F.lit("Y")}
    )
    rows = ElectorsImputer().score(model, unseen_area_df).collect()
    assert all(row.voters <= row.predicted_electors < 5 * row.voters for row in rows)


def test_size_model_returns_nulls_on_perfect_separation(spark, tmp_path):
    returns = [make_return((50, 25, 30, 15, 10, 20, 0, 0, 0)), make_return()]
    data_dir = write_dataset(tmp_path, town_returns=assign_return_ids(returns))
    assert learning.no_spoilt_size_model(spark, data_dir).collect() == [
        ("ALTA", 2, 1, *[None] * 3)
    ]


def test_clusters_are_compact_reproducible_and_saved(spark, sample_data, tmp_path):
    result = learning.similar_town_clusters(spark, sample_data, str(tmp_path))
    result_pdf = result.toPandas().set_index("return_id").sort_index()
    clean = sorted(
        expected_rows("clean_returns", sample_data), key=lambda row: row["return_id"]
    )
    features = [
        (
            math.log(r["electors"]),
            r["voters"] / r["electors"],
            r["votes_yes"] / r["voters"],
        )
        for r in clean
        if r["electors"] >= r["voters"]
    ]
    assert np.allclose(result_pdf[list(FEATURES)], features)

    points = features / np.std(features, axis=0, ddof=1)
    labels = result_pdf.cluster_id.to_numpy()
    assert set(labels) == set(range(8))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * total_sum_of_squares

    loaded_model = TownClusters.load(spark, str(tmp_path / "clusters"))
    refitted_model = TownClusters.fit(result.repartition(5, "turnout"))
    assert np.allclose(loaded_model.means, refitted_model.means)
    assert_same_rows(
        loaded_model.assign(result.drop("cluster_id")), collect_rows(result)
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 8])
def test_assigns_one_cluster_per_distinct_point_up_to_k(
    spark, tmp_path, distinct_points
):
    sizes = [1000, 10**9, *range(1001, 1007)][:distinct_points]
    returns = [make_return(electors=size) for size in sizes + sizes[:1] * 50]
    data_dir = write_dataset(tmp_path, town_returns=assign_return_ids(returns))
    rows = learning.similar_town_clusters(spark, data_dir).collect()
    assert {row.cluster_id for row in rows} == set(range(distinct_points))
    assert len({(row.log_electors, row.cluster_id) for row in rows}) == distinct_points


@pytest.mark.parametrize(
    ("module", "query"),
    [
        ("clusters", learning.similar_town_clusters),
        ("no_spoilt", learning.no_spoilt_size_model),
    ],
)
def test_fit_raises_on_non_convergence(spark, tiny_data, monkeypatch, module, query):
    monkeypatch.setattr(f"tallyhouse.models.{module}._ITERATION_LIMIT", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        query(spark, tiny_data)


def test_ballot_stuffing_ranks_above_elector_count_errors(spark, tmp_path):
    # The returns and the ballot stuffing injected into some of them are synthetic.
    rng = random.Random(5)
    stuffed = {
        return_id: rng.choice(["yes", "no"])
        for return_id in rng.sample(range(1, 3001), 30)
    }
    returns = []
    for return_id in range(1, 3001):
        province = rng.randrange(10)
        electors = int(math.exp(rng.uniform(6, 10)))
        voters = int(electors * rng.gauss(0.45 + 0.03 * province, 0.03))
        yes = int(
            voters * rng.gauss(0.4 - 0.02 * province + 0.02 * math.log(electors), 0.03)
        )
        votes = Counter(yes=yes, no=voters - yes)
        if return_id in stuffed:
            votes[stuffed[return_id]] += voters // 3
        elif return_id % 10 < 3:
            electors = (0, electors // 10, voters + 1)[return_id % 10]
        counts = (electors, 1, votes.total(), 1, votes["yes"], votes["no"], 0, 0, 0)
        returns.append(make_return(counts, province=f"P{province}"))

    data_dir = write_dataset(tmp_path, town_returns=assign_return_ids(returns))
    top_ranked = learning.suspicious_return_scores(spark, data_dir).where(
        "suspicion_rank <= 30"
    )
    detected = [
        row for row in top_ranked.collect() if stuffed.get(row.return_id) == row.favours
    ]
    assert len(detected) >= 28
    assert np.mean(
        [row.stuffed_ballots / row.voters for row in detected]
    ) == pytest.approx(0.25, 0.2)


def test_scores_every_balanced_return_with_voters(spark, any_data):
    rows = expected_rows("classify_returns", any_data)
    eligible = [r for r in rows if r["status"] in ("clean", "zero") and r["voters"]]
    scored = learning.suspicious_return_scores(spark, any_data).collect()
    assert sorted(row.return_id for row in scored) == sorted(
        row["return_id"] for row in eligible
    )
    assert all(math.isfinite(row.score) and row.suspicion_rank >= 1 for row in scored)
    assert all(row.electorate_in_doubt == (row.electors < row.voters) for row in scored)
