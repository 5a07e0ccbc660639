"""Corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All but
the last preserve their input columns, including extra ones, and empty input gives empty output.
``run`` persists each stage's output, so losing an executor only recomputes part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import unique_column_name
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language_id import fit_language_identifier, filter_known_languages
from tallyhouse.llm.queries import read_corpus_table
from tallyhouse.llm.sentence_pieces import PieceModel, encode_pieces
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.workspace import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Rows without a ``lang`` label are excluded from training but still classified by their text.
    """
    return filter_known_languages(docs, fit_language_identifier(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a lower id.

    Documents that lose all their words are dropped, and those that lose none are unchanged.
    ``n_chars`` is recomputed for the rest.
    """
    original_col = unique_column_name(docs, "original")
    metadata_cols = [name for name in docs.columns if name != "text"]
    cleaned = remove_repeats(
        docs.withColumn(original_col, F.struct("*").dropFields("text"))
    )
    is_unchanged = F.col("n_removed") == 0
    columns = {name: F.col(original_col)[name] for name in metadata_cols} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast("bigint")
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(length)
    filtered_docs = cleaned.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_docs.select(*(columns[name].alias(name) for name in docs.columns))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a test item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text yields no tokens."""
    return encode_pieces(docs, PieceModel.load()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table and return the final output.

    Each stage writes a new Parquet table, named after the stage, under ``output_dir``, which
    defaults to a new directory in ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
