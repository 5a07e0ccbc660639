"""Document quality classification using attention-based multiple instance learning.

Each document is a bag of passages (``passages``), pooled by gated attention (``attention``). The
model is trained on a bounded sample of labelled documents; scoring is one scan without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.attention import GatedAttention
from tallyhouse.llm.batches import (
    binary_array,
    flatten_binary,
    struct_array,
    make_text_udf,
    utf8,
    with_fields,
)
from tallyhouse.llm.passages import FEATURE_COUNT, passage_features
from tallyhouse.llm.sampling import bounded_sample, sample_by_id
from tallyhouse.workspace import checkpoint

TRAINING_DOCUMENTS = 8_192
TRAINING_BYTES = 32 * 1024**2
_PASSAGE_BYTES = FEATURE_COUNT * np.dtype(np.float16).itemsize


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    training_documents: int = TRAINING_DOCUMENTS,
    training_bytes: int = TRAINING_BYTES,
    steps: int = 800,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> GatedAttention:
    """Train a classifier on full document texts, joined to 0/1 ``labels`` by integer id.

    The sample is capped at ``training_documents`` labels and ``training_bytes`` of text. Other
    label values, null ids and unmatched labels are ignored. An id with both labels contributes an
    example to each class.
    """
    valid_labels = labels.select(F.col(id_column).cast("bigint"), label_column).toDF(
        "id", "label"
    )
    valid_labels = valid_labels.filter(F.isnotnull("id") & F.col("label").isin(0, 1))
    (distinct_id_count,) = valid_labels.agg(F.approx_count_distinct("id")).first()
    sampled_labels = sample_by_id(
        valid_labels, training_documents, distinct_id_count, "quality"
    )
    texts = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    labelled = checkpoint(
        texts.join(F.broadcast(sampled_labels.distinct()), "id").select("text", "label")
    )
    features_udf = make_text_udf(_packed_features, "binary")
    sample = bounded_sample(labelled, training_bytes).select(
        F.xxhash64("text").alias("order"),
        "label",
        features_udf("text").alias("passages"),
    )
    # Sort so that training is deterministic regardless of input partitioning.
    bags = sample.toArrow().sort_by([("order", "ascending"), ("label", "ascending")])
    data, offsets = flatten_binary(bags["passages"].combine_chunks())
    instances = data.view(np.float16).reshape(-1, FEATURE_COUNT)
    return GatedAttention.fit(
        instances, offsets // _PASSAGE_BYTES, bags["label"].to_numpy(), steps
    )


def _packed_features(texts: pa.Array) -> pa.Array:
    features, offsets = passage_features(texts)
    data = features.astype(np.float16).ravel().view(np.uint8)
    return binary_array(data, offsets * _PASSAGE_BYTES).cast(pa.binary())


def score_quality(
    docs: DataFrame, model: GatedAttention, text_column: str = "text"
) -> DataFrame:
    """Score every row, adding or replacing ``score``, ``n_passages`` and ``top_passage``.

    ``score`` is the probability of label 1, based only on the full text. ``top_passage`` is the
    zero-based index of the first passage with the highest attention weight. Null texts and texts
    with no words are scored as one empty passage. A model trained on no labels always returns 0.5.
    """
    schema = "score double, n_passages bigint, top_passage bigint"
    score_udf = make_text_udf(partial(_score, model=model), schema)
    return with_fields(docs, score_udf(utf8(text_column)))


def _score(texts: pa.Array, model: GatedAttention) -> pa.Array:
    features, offsets = passage_features(texts)
    result = model.forward(features, offsets)
    bag_sizes = np.diff(offsets)
    attention_order = np.lexsort(
        (-result.attention, np.repeat(np.arange(len(bag_sizes)), bag_sizes))
    )
    return struct_array(
        score=result.probability.astype(np.float64),
        n_passages=bag_sizes,
        top_passage=attention_order[offsets[:-1]] - offsets[:-1],
    )
