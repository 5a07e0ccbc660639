"""Model-based imputation of missing elector counts and yes shares.

Each model is evaluated against a province-ratio baseline on held-out clean returns.
"""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased, first_match
from tallyhouse.functions.numbers import clamp, logistic, logit
from tallyhouse.models.area_regression import AREA, AreaRegression, size_features
from tallyhouse.operators.estimation import lacks_vote_split
from tallyhouse.operators.validation import has_status
from tallyhouse.sources.tables import replace_table
from tallyhouse.workspace import checkpoint, checkpoint_and_measure

log = logging.getLogger(__name__)

# Hold out one in five labelled returns as the test set.
HOLD_OUT_EVERY = 5
_INPUT_COUNTS = ("electors", "voters", "voters_m", "votes_yes")


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its predictions for every split, and one row of test errors."""

    model: AreaRegression
    predictions: DataFrame
    errors: DataFrame

    def save(self, output_dir: str) -> None:
        """Write the ``model`` and ``test_errors`` tables."""
        self.model.save(output_dir, "model")
        errors_df = replace_table(self.errors, output_dir, "test_errors")
        log.info("held-out errors: %s", errors_df.first().asDict())


class RatioImputer(ABC):
    """Models the log-odds of the ratio ``part / whole`` from a return's area and features."""

    part: str
    whole: str
    prediction: str

    @abstractmethod
    def is_known(self) -> Column:
        """Return a predicate for classified returns whose ratio is a reliable label."""

    @abstractmethod
    def is_wanted(self) -> Column:
        """Return a predicate for typed returns that need imputation."""

    @abstractmethod
    def features(self) -> dict[str, Column]:
        """Return finite, roughly unit-scale features that do not leak the target."""

    @abstractmethod
    def estimate(self, ratio: Column) -> Column:
        """Convert a predicted ratio to the imputed value."""

    @abstractmethod
    def error(self, estimate: Column) -> Column:
        """Return the error of an estimate against a labelled return's actual value."""

    def score(self, model: AreaRegression, typed_df: DataFrame) -> DataFrame:
        """Add the prediction column to typed returns, such as those from a later delivery."""
        predicted_df = model.predict(typed_df.withColumns(self.features()), "log_odds")
        estimate = self.estimate(logistic(F.col("log_odds")))
        return predicted_df.select(*typed_df.columns, estimate.alias(self.prediction))

    def train(self, classified_df: DataFrame) -> TrainingResult:
        """Fit on the 'train' split, then score the 'train', 'test' and 'impute' splits."""
        is_known = self.is_known()
        is_held_out = F.col("return_id") % HOLD_OUT_EVERY == 0
        splits = {
            "test": is_known & is_held_out,
            "train": is_known,
            "impute": self.is_wanted(),
        }
        split_df = classified_df.withColumn("split", first_match(splits)).dropna(
            subset="split"
        )
        split_df = checkpoint(
            split_df.select("return_id", "split", *AREA, *_INPUT_COUNTS)
        )

        features = self.features()
        train_df = split_df.filter("split = 'train'")
        target = logit(F.try_divide(self.part, self.whole), margin=0.02)
        examples_df = train_df.withColumns({**features, "target": target})
        model = AreaRegression.fit(examples_df, "target", list(features))
        scored_df = self.score(model, split_df)
        errors_df = self._test_errors(train_df, scored_df.filter("split = 'test'"))
        return TrainingResult(
            model, scored_df.select("return_id", "split", self.prediction), errors_df
        )

    def _test_errors(self, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        """Compute the mean test error of the model and of the baseline.

        The baseline uses the province ratio, falling back to the national ratio.
        """
        totals = aliased(part=F.sum(self.part), whole=F.sum(self.whole))
        province_totals = checkpoint_and_measure(
            train_df.groupBy("province").agg(*totals),
            ratio=F.try_divide(F.sum("part"), F.sum("whole")),
        )
        baseline_ratio = F.coalesce(
            F.try_divide("part", "whole"), F.lit(province_totals.facts.ratio)
        )
        return test_df.join(province_totals.lookup, "province", "left").agg(
            F.count("*").alias("test_rows"),
            F.avg(self.error(F.col(self.prediction))).alias("model_error"),
            F.avg(self.error(self.estimate(baseline_ratio))).alias("baseline_error"),
        )


class ElectorsImputer(RatioImputer):
    """Imputes electors as voters divided by predicted turnout, so never fewer than voters."""

    part, whole, prediction = "voters", "electors", "predicted_electors"

    def is_known(self) -> Column:
        return has_status("clean") & (F.col("electors") >= F.col("voters"))

    def is_wanted(self) -> Column:
        return (F.col("voters") > 0) & F.isnull("electors")

    def features(self) -> dict[str, Column]:
        return {
            **size_features("voters"),
            "yes_lean": _standardized_share(
                "votes_yes", "voters", usual=0.5, spread=0.1
            ),
            "male_lean": _standardized_share(
                "voters_m", "voters", usual=0.5, spread=0.03
            ),
        }

    def estimate(self, ratio: Column) -> Column:
        return F.try_divide("voters", ratio)

    def error(self, estimate: Column) -> Column:
        return F.abs(F.log(estimate / F.col("electors")))


class VoteSplitImputer(RatioImputer):
    """Imputes the yes share from area, size and turnout, without using ballot results."""

    part, whole, prediction = "votes_yes", "voters", "predicted_share_yes"

    def is_known(self) -> Column:
        return has_status("clean")

    def is_wanted(self) -> Column:
        return lacks_vote_split()

    def features(self) -> dict[str, Column]:
        return {
            **size_features("voters"),
            "turnout_lean": _standardized_share(
                "voters", "electors", usual=0.7, spread=0.1
            ),
        }

    def estimate(self, ratio: Column) -> Column:
        return ratio

    def error(self, estimate: Column) -> Column:
        return F.abs(estimate - F.col("votes_yes") / F.col("voters"))


def _standardized_share(
    numerator: str, denominator: str, usual: float, spread: float
) -> Column:
    """Return the share's z-score clamped to [-4, 4]; 0 if the share is null or outside [0, 1]."""
    share = F.try_divide(numerator, denominator)
    return F.when(
        share.between(0, 1), clamp((share - usual) / spread, -4.0, 4.0)
    ).otherwise(0.0)
