"""Queries that train and apply machine learning models based on the clean returns."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import no_spoilt, tampering
from tallyhouse.models.clusters import TownClusters, town_features
from tallyhouse.models.imputation import ElectorsImputer, VoteSplitImputer
from tallyhouse.plans import inputs
from tallyhouse.workspace import checkpoint, new_scratch_path


def learned_electors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to impute missing elector counts, and save it with its holdout error."""
    training_result = ElectorsImputer().train(
        inputs.load_classified_returns(spark, data_dir)
    )
    training_result.save(output_dir or new_scratch_path(spark))
    return training_result.predictions


def learned_vote_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to impute missing yes-vote shares, and save it with its holdout error."""
    training_result = VoteSplitImputer().train(
        inputs.load_classified_returns(spark, data_dir)
    )
    training_result.save(output_dir or new_scratch_path(spark))
    return training_result.predictions


def no_spoilt_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which provinces have more returns without spoilt ballots than town size predicts."""
    return no_spoilt.expected_suspects(inputs.load_clean_returns(spark, data_dir))


def similar_town_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the returns into eight town clusters, and save the model for later batches."""
    features = checkpoint(town_features(inputs.load_clean_returns(spark, data_dir)))
    model = TownClusters.fit(features)
    model.save(spark, output_dir or new_scratch_path(spark))
    return model.assign(features)


def suspicious_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the balanced returns by how strongly they suggest ballot stuffing."""
    return tampering.score_returns(inputs.load_classified_returns(spark, data_dir))
