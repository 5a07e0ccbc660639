"""Test language identification against a reference PPM coder and on held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    filter_known_languages,
)
from tallyhouse.llm.sampling import bounded_sample
from tests.llm import brute_force
from tests.llm.support import (
    DOCS_SCHEMA,
    SYLLABLES,
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_table_rows

LABELLED_SCHEMA = "text string, lang string"
TRAINING_TEXTS = {
    lang: [make_prose(seed, 150, lang) for seed in range(4)] for lang in SYLLABLES
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    ignored_rows = [rows[0], (None, "dd"), ("123", "ee"), ("unlabelled", None)]
    return fit_language_identifier(make_df(spark, LABELLED_SCHEMA, rows + ignored_rows))


@pytest.mark.parametrize("step_bytes", [1, 3, 50, 10**6])
def test_code_lengths_match_brute_force(model, step_bytes):
    texts = ["", "k", "ka", make_prose(9, 30), make_prose(9, 30, "bb"), "Жук 🗳 xyz\x00"]
    expected = [
        [brute_force.ppm_bits(corpus, text, 4) for corpus in TRAINING_TEXTS.values()]
        for text in texts
    ]
    actual = model.code_lengths(pa.array([text.encode() for text in texts]), step_bytes)
    assert np.allclose(actual, expected)


@pytest.mark.parametrize("context", [b"kalo", b"zzlo", b"zzzz", b"\xff" * 4])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
    assert np.exp2(-model.trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    mixed_language_text = make_prose(1, 300) + " " + make_prose(1, 3000, "cc")
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [*make_edge_case_rows(), (20, "12 + 3"), (21, mixed_language_text)],
    )
    rows = collect_rows(
        identify_languages(with_conflicting_columns(docs_df, "score", "result"), model)
    )
    undetermined = [
        (row["doc_id"], row["score"]) for row in rows if row["lang_pred"] == "und"
    ]
    assert undetermined == [(doc_id, 0) for doc_id in (1, 2, 3, None, 20)]
    assert [row["lang_pred"] for row in rows[-3:]] == ["aa", "und", "cc"]
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert_columns_preserved(rows, "result")
    assert identify_languages(docs_df.filter("doc_id = 99"), model).collect() == []


def test_filters_out_unknown_languages(spark, model):
    docs_df = make_docs_df(
        spark, [make_prose(9, 20), None, "###", "Жук жужжит", make_prose(9, 3, "bb")]
    )
    filtered_rows = collect_rows(
        filter_known_languages(with_conflicting_columns(docs_df, "language"), model)
    )
    assert [row["doc_id"] for row in filtered_rows] == [0, 4]
    assert_columns_preserved(filtered_rows, "language")


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = make_docs_df(spark, ["same"])
    for rows, expected in [
        ([("same", "y"), ("same", "x")], ("x", 0.5)),
        ([], ("und", 0)),
    ]:
        model = fit_language_identifier(make_df(spark, LABELLED_SCHEMA, rows))
        assert (
            identify_languages(docs_df, model).select("lang_pred", "score").first()
            == expected
        )
        assert filter_known_languages(docs_df, model).count() == 1


def test_sample_respects_byte_limit_and_keeps_all_rare_language_rows(spark):
    rows = [(make_prose(n, 50), "aa") for n in range(500)] + [
        (make_prose(0, 50), "aa")
    ] * 500
    labelled_df = make_df(
        spark, LABELLED_SCHEMA, [*rows, ("rare", "bb"), ("scarce", "bb")]
    )
    sample_by_lang = bounded_sample(labelled_df, 20_000, F.col("lang")).groupBy("lang")
    bytes_by_lang = dict(sample_by_lang.agg(F.sum(F.octet_length("text"))).collect())
    assert 15_000 < bytes_by_lang["aa"] <= 20_000
    assert bytes_by_lang["bb"] == 10


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_data, "documents")
    }
    rows = queries.language_id(spark, sample_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
