"""Tests for the quality classifier's gradients, attention and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.attention import GatedAttention
from tallyhouse.llm.passages import PASSAGE_WORDS, passage_features
from tallyhouse.llm.quality import fit_quality_classifier, score_quality
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document(seed, num_passages, corrupt_index=None):
    """Generate a synthetic document, optionally corrupting the passage at `corrupt_index`."""
    passages = [make_prose((seed, i), PASSAGE_WORDS) for i in range(num_passages)]
    if corrupt_index is not None:
        passages[corrupt_index] = passages[corrupt_index].replace(" ", "$$$ ")
    return "\n".join(passages)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        make_document(n, 8, None if n % 2 else rng.randrange(8)) for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(200)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    return fit_quality_classifier(
        make_docs_df(spark, texts), make_df(spark, LABELS_SCHEMA, labels), 150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.random((7, 5))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])
    initial_params = GatedAttention.fit(instances, offsets, labels, steps=0).parameters
    params = {
        name: rng.normal(0, 0.5, value.shape) for name, value in initial_params.items()
    }
    model = GatedAttention(np.zeros(5), np.ones(5), params)

    def compute_loss():
        probability = model.forward(instances, offsets).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in model.gradients(instances, offsets, labels).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        params[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_attention_locates_corrupt_passage_from_document_labels(spark, model):
    texts = [
        make_document("new", 12, corrupt_index) for corrupt_index in (0, 5, 11, None)
    ]
    rows = score_quality(make_docs_df(spark, texts), model).collect()
    assert [row.top_passage for row in rows[:3]] == [0, 5, 11]
    assert [row.score > 0.5 for row in rows] == [False, False, False, True]


def test_passage_features_are_independent_of_batching():
    texts = [b"a b a b a", b"", make_prose(1, 200).encode(), b"a b a"]
    batched, offsets = passage_features(pa.array(texts))
    assert offsets.tolist() == [0, 1, 2, 6, 7]
    assert np.array_equal(
        batched, np.vstack([passage_features(pa.array([t]))[0] for t in texts])
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, make_edge_case_rows()), "score", "result", "label"
    )
    rows = collect_rows(score_quality(docs_df, model))
    assert [row["n_passages"] for row in rows] == [1] * 10 + [6251]
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert [row["score"] for row in rows[:3]] == pytest.approx([rows[0]["score"]] * 3)
    assert_columns_preserved(rows, "result", "label")
    assert score_quality(make_df(spark, DOCS_SCHEMA, []), model).collect() == []


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_docs_df(spark, ["some text", None])
    model = fit_quality_classifier(docs_df, make_df(spark, LABELS_SCHEMA, []))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [0.5, 0.5]


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_data, "labels")
    }
    rows = queries.quality_scores(spark, sample_data).collect()
    assert len(rows) == len(read_table_rows(sample_data, "documents"))
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.96
    )
