"""Model how well town size explains returns with no spoilt ballots."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import count_rows
from tallyhouse.functions.numbers import logistic
from tallyhouse.operators.anomalies import has_no_spoilt_ballot
from tallyhouse.workspace import checkpoint, checkpoint_and_measure

_ITERATION_LIMIT = 100


def expected_suspects(clean_df: DataFrame) -> DataFrame:
    """Compute the actual and expected number of returns with no spoilt ballots per province.

    The model is an unregularized logistic regression on log(voters). The model columns are null
    if voter count separates the two classes, since no finite maximum likelihood estimate exists.
    """
    is_suspect = has_no_spoilt_ballot().alias("suspect")
    counts_df = checkpoint(count_rows(clean_df, "province", "voters", is_suspect))
    intercept, slope = (F.lit(value).cast("double") for value in _fit(counts_df))
    row_count = F.col("row_count")
    provinces_df = counts_df.groupBy("province").agg(
        F.sum(row_count).alias("clean_rows"),
        F.sum(row_count * F.col("suspect").cast("int")).alias("suspect_rows"),
        F.sum(row_count * logistic(intercept + slope * F.log("voters"))).alias(
            "expected_rows"
        ),
    )
    return provinces_df.withColumns({"intercept": intercept, "slope": slope})


def _fit(counts_df: DataFrame) -> tuple[float, float] | tuple[None, None]:
    """Fit the logistic regression and return its intercept and slope.

    Trains on one weighted row per voter count and label, so iterations do not rescan the returns.
    """
    weights_df = counts_df.groupBy("voters", "suspect").agg(
        F.sum("row_count").alias("weight")
    )
    weights_checkpoint = checkpoint_and_measure(
        weights_df,
        heaviest=F.max("weight"),
        overlap=F.expr(
            "min(IF(suspect, voters, NULL)) < max(IF(suspect, NULL, voters)) "
            "AND min(IF(suspect, NULL, voters)) < max(IF(suspect, voters, NULL))"
        ),
    )
    if not weights_checkpoint.facts.overlap:
        return None, None
    training_df = weights_checkpoint.rows.select(
        F.col("suspect").cast("double").alias("label"),
        array_to_vector(F.array(F.log("voters"))).alias("features"),
        # Normalize the weights: above 1, the solver starts at extreme odds and can diverge.
        (F.col("weight") / weights_checkpoint.facts.heaviest).alias("weight"),
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", tol=1e-8
    )
    model = estimator.setMaxIter(_ITERATION_LIMIT).fit(training_df)
    if model.summary.numIterations >= _ITERATION_LIMIT:
        raise RuntimeError(
            f"the logistic fit did not converge in {_ITERATION_LIMIT} iterations"
        )
    return model.intercept, float(model.coefficients[0])
