"""Rank balanced returns by the strength of the evidence for ballot stuffing.

Ballots added for one side keep a return balanced, but raise both its turnout and that side's
share (Klimek, Yegorov, Hanel and Thurner, 2012). Two regressions predict turnout and yes share
from a return's location and size, and the residual dispersion is estimated per size bucket.
The stuffed fraction is estimated separately from turnout and from share, and the smaller estimate
is scored in standard errors. A mistyped electorate affects only turnout, so it does not raise
the score on its own.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased, all_of
from tallyhouse.functions.frames import compute_once
from tallyhouse.functions.numbers import (
    clamp,
    doubling_bucket,
    logistic,
    logit,
    to_count,
)
from tallyhouse.models.area_regression import AreaRegression, size_features
from tallyhouse.operators.ordering import rank_descending
from tallyhouse.operators.validation import has_status
from tallyhouse.schema import NAME_COLUMNS
from tallyhouse.workspace import checkpoint, checkpoint_and_measure

_RATIOS = ("turnout", "share_yes")
# Weight, in rows, of the global dispersion used as a prior for each size bucket.
_PRIOR_ROWS = 20
_MIN_DISPERSION = 0.001
# Returns with a residual above this many standard deviations are excluded from the next fit.
_OUTLIER_THRESHOLD = 2.5
# Some normal returns also exceed the threshold, so refitting stops at or below this outlier rate.
_EXPECTED_OUTLIER_RATE = 0.04
# Tolerance in standard errors. Two estimates of the same fraction rarely differ by more.
_AGREEMENT = 2


def score_returns(classified_df: DataFrame) -> DataFrame:
    """Score every balanced return that has voters; ``suspicion_rank`` 1 is the most suspicious.

    ``favours`` is the side that stuffing would have helped, and ``stuffed_ballots`` the estimated
    number of added ballots. A return with fewer electors than voters is flagged as
    ``electorate_in_doubt`` and scored on share alone. A high score warrants review but is not proof.
    """
    base_columns = (
        "return_id",
        *NAME_COLUMNS,
        "electors",
        "voters",
        "electorate_in_doubt",
    )
    balanced_df = classified_df.filter(has_status("clean", "zero")).filter("voters > 0")
    ratios_df = balanced_df.withColumn(
        "electorate_in_doubt", F.expr("electors < voters")
    ).selectExpr(
        *base_columns,
        "try_divide(voters, electors) AS turnout",
        "votes_yes / voters AS share_yes",
        "status = 'clean' AND NOT electorate_in_doubt AS is_plausible",
    )
    baseline_df = _fit_robust_baseline(checkpoint(ratios_df))

    best_estimate = F.greatest(
        _estimate_stuffing("yes", 1.0), _estimate_stuffing("no", 0.0)
    )
    stuffed_ballots = to_count(
        clamp(F.col("best.fraction"), 0.0, 1.0) * F.col("voters")
    )
    scored_df = compute_once(baseline_df, best=best_estimate).select(
        *base_columns,
        *(name for ratio in _RATIOS for name in (ratio, f"expected_{ratio}")),
        "best.favours",
        stuffed_ballots.alias("stuffed_ballots"),
        F.round("best.score", 3).alias("score"),
    )
    return rank_descending(checkpoint(scored_df), [], "score", "suspicion_rank")


def _fit_robust_baseline(df: DataFrame) -> DataFrame:
    """Fit the baseline, refitting without outliers while their rate is higher than expected."""
    while True:
        baseline_df = _with_dispersion(_with_expectations(df))
        is_inlier = all_of(
            F.abs(_residual(r)) <= _OUTLIER_THRESHOLD * F.col(f"{r}_scatter")
            for r in _RATIOS
        )
        (outlier_rate,) = (
            baseline_df.filter("is_plausible")
            .agg(F.avg((~is_inlier).cast("int")))
            .first()
        )
        if (outlier_rate or 0) <= _EXPECTED_OUTLIER_RATE:
            return baseline_df
        flagged_df = baseline_df.withColumn(
            "is_plausible", F.col("is_plausible") & is_inlier
        )
        df = checkpoint(flagged_df.select(*df.columns))


def _with_expectations(df: DataFrame) -> DataFrame:
    """Add ``expected_<ratio>`` predictions from models trained on the plausible returns.

    Size features use voters rather than electors, because the balance rule validates voters.
    """
    features = size_features("voters")
    predicted_df = features_df = df.withColumns(features)
    for ratio in _RATIOS:
        training_df = features_df.filter("is_plausible").withColumn(
            "target", logit(F.col(ratio), margin=0.05)
        )
        model = AreaRegression.fit(training_df, "target", list(features))
        output_col = f"expected_{ratio}"
        predicted_df = model.predict(predicted_df, output_col).withColumn(
            output_col, logistic(F.col(output_col))
        )
    return predicted_df


def _residual(ratio: str) -> Column:
    return F.col(ratio) - F.col(f"expected_{ratio}")


def _with_dispersion(predicted_df: DataFrame) -> DataFrame:
    """Add ``<ratio>_scatter``: the residual dispersion of plausible returns per size bucket."""
    bucketed_df = predicted_df.withColumn("size_class", doubling_bucket("voters"))
    # Use absolute residuals, since tampered returns would inflate squared ones.
    residual_sums = {
        f"{ratio}_gaps": F.sum(F.least(F.abs(_residual(ratio)), F.lit(1.0)))
        for ratio in _RATIOS
    }
    bucket_stats = checkpoint_and_measure(
        bucketed_df.filter("is_plausible")
        .groupBy("size_class")
        .agg(*aliased(n=F.count("*"), **residual_sums)),
        **{ratio: F.sum(f"{ratio}_gaps") / F.sum("n") for ratio in _RATIOS},
    )

    def estimate_dispersion(ratio: str) -> Column:
        global_mae = bucket_stats.facts[ratio] or 0.0
        smoothed_mae = (F.col(f"{ratio}_gaps") + _PRIOR_ROWS * global_mae) / (
            F.col("n") + _PRIOR_ROWS
        )
        stddev = F.coalesce(smoothed_mae, F.lit(global_mae)) * math.sqrt(math.pi / 2)
        return F.greatest(stddev, F.lit(_MIN_DISPERSION))

    joined_df = bucketed_df.join(bucket_stats.lookup, "size_class", "left")
    return joined_df.withColumns(
        {f"{ratio}_scatter": estimate_dispersion(ratio) for ratio in _RATIOS}
    )


def _estimate_stuffing(side: str, stuffed_yes_share: float) -> Column:
    """Estimate the stuffed ``fraction`` for one side that both ratios support, and its ``score``.

    If a fraction s of the counted ballots was added, turnout is inflated by s * turnout, and the
    yes share shifts by s times its distance to the yes share of the added ballots. A turnout far
    above what the share explains suggests an incorrect electorate and gets no weight.
    """
    max_shift = stuffed_yes_share - F.col("expected_share_yes")
    has_valid_turnout = ~F.col("electorate_in_doubt")
    share_estimate = F.try_divide(_residual("share_yes"), max_shift)
    turnout_estimate = F.when(
        has_valid_turnout, _residual("turnout") / F.col("turnout")
    )
    share_error = F.try_divide("share_yes_scatter", max_shift)
    turnout_error = F.col("turnout_scatter") / F.col("expected_turnout")
    estimates_agree = turnout_estimate - share_estimate <= _AGREEMENT * F.hypot(
        share_error, turnout_error
    )
    fraction = F.least(share_estimate, turnout_estimate)
    precision = F.hypot(
        1 / share_error, F.when(estimates_agree, 1 / turnout_error).otherwise(0.0)
    )
    return F.struct(
        *aliased(
            score=fraction * precision,
            # Tie-breaker for when a low turnout caps both sides' estimates equally.
            lean=_residual("share_yes") * F.signum(max_shift),
            fraction=fraction,
            favours=F.lit(side),
        )
    )
