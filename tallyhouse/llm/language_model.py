"""Train the maximum-entropy language model on a whole corpus, and score texts with it.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). Texts are hashed into a
few shards, processed in sequence. For each shard, every task runs SGD on its partition starting
from the shared weights, and the results are averaged on the executors. Each text is used exactly
once, and only the fixed-size averaged weight table is collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    iter_chunks,
    document_key,
    segment_sums,
    unique_column_name,
    struct_array,
    make_text_udf,
    utf8,
)
from tallyhouse.llm.maxent import ClassTree, MaxEnt
from tallyhouse.llm.token_counts import (
    HEAD_TOKENS,
    SMOOTHING,
    HeadVocabulary,
    TokenCounts,
    Tokens,
    count_tokens,
)

# Each task emits a full weight table, so it needs about this many tokens to amortise that cost.
_TOKENS_PER_TASK = 2**22
_BLOCKS = 64
_FAN_IN = 128
_PARAMETERS = "block int, source int, tokens bigint, values binary"


@dataclass(frozen=True)
class LanguageModel:
    """Exact token ``counts`` from the training corpus and the trained ``context`` model."""

    counts: TokenCounts
    context: MaxEnt


def fit_language_model(
    docs: DataFrame,
    hash_bits: int = 17,
    class_depth: int = 3,
    shares: int = 4,
    learning_rate: float = 0.25,
    head_tokens: int = HEAD_TOKENS,
    text_column: str = "text",
) -> LanguageModel:
    """Train on the full text of every row, including duplicates and treating nulls as empty.

    The model has ``2 ** hash_bits`` weight rows and ``16 ** class_depth`` leaves regardless of
    corpus size. ``shares`` is the number of training shards. The weights depend slightly on input
    partitioning. With empty input, the model assigns all probability to the unknown token.
    """
    counts = count_tokens(docs, head_tokens, text_column)
    by_suffix = counts.table.groupBy(F.substring("token", -2, 2).alias("ending"))
    suffixes = by_suffix.agg(
        (F.sum("count") + SMOOTHING * F.count("*")).alias("mass")
    ).toArrow()
    classes = ClassTree.build(
        counts.head,
        suffixes["ending"].combine_chunks(),
        suffixes["mass"].to_numpy(),
        class_depth,
    )
    model = MaxEnt.untrained(classes, hash_bits)
    texts_df = docs.select(utf8(text_column).alias("text"))
    num_tasks = max(1, math.ceil(counts.total / shares / _TOKENS_PER_TASK))
    for shard in range(shares):
        shard_df = texts_df.filter(
            F.pmod(F.xxhash64("text"), F.lit(shares)) == shard
        ).coalesce(num_tasks)
        params_df = shard_df.mapInArrow(
            partial(_train_partition, start=model, rate=learning_rate), _PARAMETERS
        )
        mean_params = _weighted_mean(
            params_df.withColumn("source", F.spark_partition_id()), num_tasks
        )
        if len(mean_params):
            weights, visits = np.split(mean_params, [model.weights.size])
            model = MaxEnt(classes, weights.reshape(model.weights.shape), visits)
    return LanguageModel(counts, model)


def _train_partition(
    batches: Iterable[pa.RecordBatch], start: MaxEnt, rate: float
) -> Iterator[pa.RecordBatch]:
    model = MaxEnt(start.classes, start.weights.copy(), start.visits.copy())
    num_tokens = 0
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk["text"])
        model.learn(tokens, rate)
        num_tokens += len(tokens.codes)
    if num_tokens:
        params = np.append(model.weights, model.visits)
        for block, values in enumerate(np.array_split(params, _BLOCKS)):
            yield _parameter_row(block, 0, num_tokens, values)


def _parameter_row(
    block: int, source: int, num_tokens: int, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array([block], pa.int32()),
            "source": pa.array([source], pa.int32()),
            "tokens": [num_tokens],
            "values": [values.astype(np.float32).tobytes()],
        }
    )


def _weighted_mean(params_df: DataFrame, num_sources: int) -> np.ndarray:
    """Average the tasks' parameters, weighted by token count, using a tree reduction per block."""

    def average_group(group: pa.Table) -> pa.Table:
        token_counts = group["tokens"].to_numpy()
        values = [
            np.frombuffer(block, np.float32) for block in group["values"].to_pylist()
        ]
        mean = np.average(values, axis=0, weights=token_counts)
        key = group["block"][0].as_py(), group["source"][0].as_py()
        return pa.table(_parameter_row(*key, int(token_counts.sum()), mean))

    while num_sources > 1:
        rekeyed_df = params_df.withColumn(
            "source", (F.col("source") / _FAN_IN).cast("int")
        )
        params_df = rekeyed_df.groupBy("block", "source").applyInArrow(
            average_group, _PARAMETERS
        )
        num_sources = math.ceil(num_sources / _FAN_IN)
    blocks = params_df.toArrow().sort_by("block")["values"].to_pylist()
    return np.frombuffer(b"".join(blocks), np.float32)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``n_tokens``, ``n_known``, ``base_score`` and ``score``, keeping all rows.

    Tokens are ASCII-lowercased words plus an end-of-text token; a null or empty text has only that
    token. ``n_known`` counts tokens seen in training. Both scores are log10 probabilities of the
    full text: ``base_score`` under a unigram model with add-0.1 smoothing, and ``score`` under the
    trained model. They depend only on the text, so null and duplicate integer ids are safe.
    """
    join_key, local_column, rare_column = (
        unique_column_name(docs, name) for name in ("document", "local", "rare")
    )
    score_udf = make_text_udf(
        partial(_score_locally, head=model.counts.head, context=model.context),
        "tokens bigint, rare bigint, log_counts double, gain double",
    )
    rare_stats_df = model.counts.rare_tallies(docs, id_column, text_column).select(
        F.col("document").alias(join_key),
        F.struct("tokens", "known", "log_counts").alias(rare_column),
    )
    joined_df = docs.withColumns(
        {
            join_key: document_key(id_column, text_column),
            local_column: score_udf(utf8(text_column)),
        }
    ).join(rare_stats_df, join_key, "left")

    local_stats = F.col(local_column)
    rare_stats = F.col(rare_column)
    # Duplicate rows share a join key, so their rare-token statistics were summed together.
    num_copies = F.try_divide(rare_stats["tokens"], local_stats["rare"])
    rare_known = F.coalesce(rare_stats["known"] / num_copies, F.lit(0)).cast("bigint")
    log_counts = local_stats["log_counts"] + F.coalesce(
        rare_stats["log_counts"] / num_copies, F.lit(0)
    )
    model_log_mass = math.log10(model.context.classes.mass)
    scores = {
        "n_tokens": local_stats["tokens"],
        "n_known": local_stats["tokens"] - local_stats["rare"] + rare_known,
        "base_score": log_counts - local_stats["tokens"] * model.counts.log_mass,
        "score": log_counts
        - local_stats["tokens"] * model_log_mass
        + local_stats["gain"],
    }
    return joined_df.withColumns(scores).drop(join_key, local_column, rare_column)


def _score_locally(texts: pa.Array, head: HeadVocabulary, context: MaxEnt) -> pa.Array:
    tokens = Tokens.of(texts)
    log_counts, rare_counts = head.tally(tokens)
    gain = segment_sums(context.log_gains(tokens), tokens.offsets)
    return struct_array(
        tokens=np.diff(tokens.offsets),
        rare=rare_counts,
        log_counts=log_counts,
        gain=gain,
    )
