"""Queries that run each operator on a full table, given a Spark session and a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import utf8
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.language_id import fit_language_identifier, identify_languages
from tallyhouse.llm.language_model import fit_language_model, score_texts
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.quality import fit_quality_classifier, score_quality
from tallyhouse.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tallyhouse.llm.sharding import ShardTree, assign_shards
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.sources.datasets import table_path

SQL_FOLDER = Path(__file__).parent / "sql"
SHARDS = 8
QUERY_ID_STEP = 50
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(utf8("doc_id")) % num_folds == fold


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(4, 2)
    )
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards, and report their shard with a ninth in the last rack.

    ``law`` is always ``key``: placement depends only on the id and the tree. Null text is treated
    as empty.
    """
    tree = ShardTree.regular(SHARDS)
    expanded_tree = tree.grown(tree.shards[-1].region, tree.shards[-1].rack)
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(utf8("text")).cast("bigint") + 1).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest, tree).withColumn(
        "grown_shard", expanded_tree.shard_of(F.col("doc_id"))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each document and check that decoding restores its text, treating null as empty."""
    model = PieceModel.load()
    encoded = encode_pieces(read_corpus_table(spark, data_dir, "documents"), model)
    round_trip = (utf8("decoded") == utf8("text")).alias("round_trip")
    return decode_pieces(encoded, model).select(
        "doc_id", "token_ids", "n_tokens", round_trip
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return removed word counts and digests of the remaining text."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(utf8(normalised_text), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log10 probabilities, excluding the 10% ``held_out`` split from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", _in_fold(10, 0).alias("held_out"))
    model = fit_language_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.counts.total).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the 20% ``held_out`` split from training."""
    held_out = _in_fold(5, 0)
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, fit_quality_classifier(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "top_passage",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing ``benchmark`` test items, listing matches and edit distances."""
    docs = read_corpus_table(spark, data_dir, "documents")
    results = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    match_count = F.size("matches").cast("bigint")
    return results.select(
        "doc_id",
        (match_count > 0).alias("contaminated"),
        match_count.alias("n_matches"),
        "matches",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


QUERIES = (
    html_main_text,
    language_id,
    hash_tree_shards,
    embedding_neighbours,
    sentence_pieces,
    substring_dedup,
    language_model_scores,
    quality_scores,
    benchmark_contamination,
    simhash_groups,
)
