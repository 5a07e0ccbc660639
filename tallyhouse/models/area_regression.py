"""Linear regression with a separate intercept for each area.

Returns from the same province are far more alike than a single pooled model can capture. Slopes
are fitted on within-area variation. Each area's mean residual becomes its effect, shrunk toward
the parent area's effect when it has few rows. All sufficient statistics come from a single pass
that sums cross products per area.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_columns, stack_rows, sums
from tallyhouse.functions.frames import create_literal_df
from tallyhouse.sources.tables import resolve_readable_path, replace_table
from tallyhouse.workspace import MeasuredCheckpoint, checkpoint, checkpoint_and_measure

AREA = ("region", "province")
# Key columns for the effects at each level, from most to least specific.
_LEVELS = {"area": AREA, "province": ("province",), "region": ("region",)}
# Shrinkage strength at each level: the weight of the parent effect, as a pseudo-count of rows.
_PRIOR_ROWS = {"area": 10, "province": 5, "region": 1}
_RIDGE = 1.0
# Round so that results do not depend on the floating-point summation order across tasks.
_DIGITS = 9
_SIZE_KNOTS = (300, 1500, 6000, 25_000)


def size_features(count: str) -> dict[str, Column]:
    """Build linear spline features of log count, so slopes can differ for villages and cities."""
    log_size = F.log(F.greatest(count, F.lit(1)))
    hinges = {
        f"size_over_{knot}": F.greatest(log_size - float(np.log(knot)), F.lit(0.0))
        for knot in _SIZE_KNOTS
    }
    return {"size": log_size, **hinges}


@dataclass(frozen=True)
class AreaRegression:
    """A fitted model. ``effects`` has columns ``level``, ``region``, ``province`` and ``value``."""

    intercept: float
    slopes: Mapping[str, float]
    effects: MeasuredCheckpoint

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, features: Sequence[str]
    ) -> "AreaRegression":
        """Fit on rows whose target and features are finite doubles. Empty input gives all zeros."""
        variables = [*features, target]
        pairs = list(itertools.combinations_with_replacement(variables, 2))
        products = (F.expr(f"sum({a} * {b}) AS {a}_by_{b}") for a, b in pairs)
        area_stats = df.groupBy(*AREA).agg(
            F.count("*").alias("n"), *sums(*variables), *products
        )
        area_stats = checkpoint(area_stats)

        within_scatter = (
            F.expr(f"sum({a}_by_{b} - {a} * {b} / n) AS {a}_by_{b}") for a, b in pairs
        )
        pooled = (
            area_stats.agg(*sums("n", *variables), *within_scatter).fillna(0).first()
        )
        scatter = np.zeros((len(variables), len(variables)))
        scatter[np.triu_indices(len(variables))] = [
            pooled[f"{a}_by_{b}"] for a, b in pairs
        ]
        scatter += np.triu(scatter, 1).T
        penalty = _RIDGE * np.eye(len(features))
        coefficients = np.linalg.solve(scatter[:-1, :-1] + penalty, scatter[:-1, -1])
        slopes = dict(zip(features, coefficients.round(_DIGITS).tolist()))
        residual_sum = pooled[target] - sum(
            slope * pooled[name] for name, slope in slopes.items()
        )
        intercept = round(residual_sum / max(pooled.n, 1), _DIGITS)

        residual = F.col(target) - intercept * F.col("n") - _weighted_sum(slopes)
        return cls(
            intercept,
            slopes,
            checkpoint_and_measure(
                _estimate_effects(area_stats.withColumn("residual", residual))
            ),
        )

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add predictions as ``output_column``, using each row's most specific known effect."""
        joined = df
        for level, keys in _LEVELS.items():
            level_effects = self.effects.lookup.filter(F.col("level") == level)
            effect = level_effects.select(
                *keys, F.col("value").alias(f"{level}_effect")
            )
            joined = joined.join(effect, list(keys), "left")
        effect = F.coalesce(*(f"{level}_effect" for level in _LEVELS), F.lit(0.0))
        prediction = self.intercept + _weighted_sum(self.slopes) + effect
        return joined.select(*df.columns, prediction.alias(output_column))

    def save(self, output_dir: str, name: str) -> None:
        """Save the model as a single table, overwriting any existing one."""
        effects = self.effects.rows
        terms = {"intercept": self.intercept, **self.slopes}
        terms_df = create_literal_df(
            effects.sparkSession, ["term", "value"], terms.items()
        )
        replace_table(
            effects.unionByName(terms_df, allowMissingColumns=True), output_dir, name
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AreaRegression":
        """Load the model that ``save`` wrote to ``path``."""
        model_df = spark.read.parquet(resolve_readable_path(spark, path))
        terms = dict(
            model_df.filter("term IS NOT NULL").select("term", "value").collect()
        )
        effects = checkpoint_and_measure(model_df.filter("term IS NULL").drop("term"))
        return cls(terms.pop("intercept"), terms, effects)


def _weighted_sum(slopes: Mapping[str, float]) -> Column:
    return sum_columns(F.col(name) * slopes[name] for name in sorted(slopes))


def _estimate_effects(area_stats: DataFrame) -> DataFrame:
    """Estimate effects at every level from each area's row count ``n`` and summed ``residual``."""

    def shrink_effect(level: str, parent_effect: Column) -> Column:
        window = Window.partitionBy(*_LEVELS[level])
        prior_weight = _PRIOR_ROWS[level]
        row_count = F.sum("n").over(window)
        prior_mean = F.sum(F.col("n") * parent_effect).over(window) / row_count
        return (F.sum("residual").over(window) + prior_weight * prior_mean) / (
            row_count + prior_weight
        )

    # Returns with no province can come from anywhere, so they get no shared province effect.
    province_effect = F.when(
        F.col("province") != "", shrink_effect("province", F.col("region_effect"))
    )
    fitted = (
        area_stats.withColumn("region_effect", shrink_effect("region", F.lit(0.0)))
        .withColumn("province_effect", province_effect)
        .withColumn(
            "area_effect",
            shrink_effect("area", F.coalesce("province_effect", "region_effect")),
        )
    )
    levels = {
        level: {
            **{
                name: F.col(name) if name in keys else F.lit(None).cast("string")
                for name in AREA
            },
            "value": F.round(f"{level}_effect", _DIGITS),
        }
        for level, keys in _LEVELS.items()
    }
    return (
        fitted.select(stack_rows("level", levels))
        .filter("value IS NOT NULL")
        .distinct()
    )
