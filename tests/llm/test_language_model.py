"""Tests for the language model's token counts, normalization and sensitivity to word order."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language_model import fit_language_model, score_texts
from tallyhouse.llm.token_counts import Tokens
from tests.llm import brute_force
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_table_rows


def make_cyclic_words(seed):
    """Return consecutive words from a fixed cycle, starting at a random offset."""
    start = random.Random(seed).randrange(40)
    return [f"W{(start + step) % 40}" for step in range(30)]


TRAINING_TEXTS = [" ".join(make_cyclic_words(seed)) for seed in range(400)] + [
    "one ka lo",
    None,
]


def tokenize(text):
    return [word.lower() for word in brute_force.split_words(text)] + [b""]


def assert_exact_counts(rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row in rows:
        tokens = tokenize(row["text"])
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        expected = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row["base_score"] == pytest.approx(expected, rel=1e-10)
        assert -math.inf < row["score"] <= 1e-9


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        # Five tasks train on each data split, and their weights are averaged in three rounds.
        patch.setattr("tallyhouse.llm.language_model._TOKENS_PER_TASK", 1300)
        patch.setattr("tallyhouse.llm.language_model._FAN_IN", 2)
        docs_df = make_docs_df(spark, TRAINING_TEXTS).repartition(5)
        return fit_language_model(
            docs_df, hash_bits=12, class_depth=2, shares=2, head_tokens=41
        )


def test_learns_word_order(spark, model):
    words = make_cyclic_words(-1)
    scored_df = score_texts(
        make_docs_df(spark, [" ".join(words), " ".join(words[::-1])]), model
    )
    forward_row, reversed_row = sorted(scored_df.collect())
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert forward_row.score > forward_row.base_score / 2
    assert reversed_row.score < reversed_row.base_score


@pytest.mark.parametrize("history", [b"", b"w3 w4 w5", b"never seen"])
def test_next_token_probabilities_sum_to_one(model, history):
    classes, counts = model.context.classes, dict(model.counts.table.collect())
    _, leaf_suffixes = np.unique(classes.ending_leaves, return_index=True)
    counts |= {
        b"unknown" + int(suffix).to_bytes(2, "big"): 0 for suffix in leaf_suffixes
    }
    tokens = Tokens.of(pa.array([history + b" " + token for token in counts]))
    log_gains = model.context.log_gains(tokens)[
        tokens.offsets[:-1] + len(history.split())
    ]
    unigram_probs = (np.array(list(counts.values())) + 0.1) / classes.mass
    assert (unigram_probs * 10**log_gains).sum() == pytest.approx(1, abs=1e-5)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    assert 0 < len(model.counts.head.tokens) < model.counts.distinct - 10
    column_names = ("document", "local", "rare", "tokens")
    docs_df = make_df(
        spark, DOCS_SCHEMA, [*make_edge_case_rows(), (9, TRAINING_TEXTS[0])]
    )
    rows = collect_rows(
        score_texts(with_conflicting_columns(docs_df, "score", *column_names), model)
    )
    assert len(rows) == docs_df.count()
    assert_exact_counts(rows, TRAINING_TEXTS)
    assert_columns_preserved(rows, *column_names)
    assert score_texts(make_df(spark, DOCS_SCHEMA, []), model).collect() == []


def test_empty_corpus_gives_empty_vocabulary(spark):
    model = fit_language_model(make_df(spark, DOCS_SCHEMA, []), hash_bits=4)
    assert_exact_counts(
        collect_rows(score_texts(make_docs_df(spark, ["a b", None]), model)), []
    )


def test_held_out_documents_score_above_unigram_baseline(spark, tiny_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_data, "documents")
    }
    scored_rows = collect_rows(queries.language_model_scores(spark, tiny_data))
    rows = [{**row, "text": texts[row["doc_id"]]} for row in scored_rows]
    train_rows, held_out_rows = (
        [row for row in rows if row["held_out"] is flag] for flag in (False, True)
    )
    assert len(rows) == len(texts)
    assert_exact_counts(rows, [row["text"] for row in train_rows])
    assert rows[0]["train_tokens"] == sum(row["n_tokens"] for row in train_rows)
    assert np.mean([row["score"] > row["base_score"] for row in held_out_rows]) >= 0.9
