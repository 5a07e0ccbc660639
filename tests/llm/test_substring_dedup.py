"""Test substring deduplication against brute-force and SQL reference implementations."""

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.substring_dedup import find_repeats, remove_repeats
from tallyhouse.llm.suffix_groups import Windows, plan_prefixes
from tallyhouse.llm.suffix_tree import repeated_windows
from tallyhouse.llm.words import Words
from tests.llm import brute_force
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows


def assert_matches_brute_force(result, rows, width):
    expected = [
        (
            doc_id,
            *remaining_words,
            len(brute_force.split_words(text)) - len(remaining_words),
        )
        for (doc_id, text), remaining_words in zip(
            rows, brute_force.remove_duplicate_windows(rows, width)
        )
    ]
    actual = [
        (r["doc_id"], *brute_force.split_words(r["text"]), r["n_removed"])
        for r in result
    ]
    assert Counter(actual) == Counter(expected)


def make_skewed_corpus():
    """Build a corpus with equal parts exact duplicates, a shared passage and a frequent bigram."""
    rng, passage = random.Random(2), make_prose(0, 30)
    text_factories = [
        lambda n: make_prose(1, 60),
        lambda n: f"{make_prose(n, 15)} {passage} {'la ' * 20} {make_prose(-n, 15)}",
        lambda n: " of the ".join(make_prose(n, 20).split()),
    ]
    return [
        (doc_id, text_factories[n % 3](n))
        for n, doc_id in enumerate(rng.sample(range(9000), 600))
    ]


@given(
    st.lists(st.binary(max_size=12) | st.text("aB \t\x1c").map(str.encode), max_size=6)
)
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words.of(pa.array([b"before", *texts])[1:], lower=True)
    token_ids, vocabulary = words.encoded()
    decoded = [
        vocabulary.take(part).to_pylist()
        for part in np.split(token_ids, words.first[1:])[:-1]
    ]
    assert decoded == [text.lower().split() for text in texts]


@given(
    st.lists(st.text("ab", max_size=40).map(" ".join), min_size=1, max_size=6),
    st.integers(1, 13),
)
@settings(max_examples=300, deadline=None)
def test_sparse_suffix_tree_finds_exactly_the_repeated_windows(texts, width):
    windows = Windows.of(pa.array([text.encode() for text in texts]), width)
    indices = np.arange(len(windows.start))
    window_texts = windows.spell(indices, indices)
    token_ids = windows.words.encoded()[0]
    expected = [
        i
        for i in indices
        if windows.text[window_texts.index(window_texts[i])] < windows.text[i]
    ]
    actual = repeated_windows(
        token_ids, windows.start, windows.anchor, windows.text, width
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize(("width", "group_windows"), [(13, 4096), (4, 300)])
def test_skewed_corpus_with_small_groups_matches_brute_force(
    spark, width, group_windows
):
    rows = make_skewed_corpus()
    result_df = remove_repeats(
        make_df(spark, DOCS_SCHEMA, rows).repartition(3), width, group_windows
    )
    assert_matches_brute_force(collect_rows(result_df), rows, width)


def test_prefix_plan_respects_size_limits_under_skew(spark):
    rows = [(doc_id, text.encode()) for doc_id, text in make_skewed_corpus()]
    corpus_df = make_df(spark, "id bigint, text binary", rows)
    plan = plan_prefixes(corpus_df, 13, group_windows=500)
    ids, texts = zip(*rows)
    group_ids, is_resolved = plan.route(Windows.of(pa.array(texts), 13), np.array(ids))
    assert np.bincount(group_ids[~is_resolved]).max() <= 2 * 500
    assert is_resolved.mean() > 1 / 3

    capped_plan = plan_prefixes(corpus_df, 13, group_windows=500, max_bytes=1000)
    assert 0 < capped_plan.crowded.nbytes <= 1000 < plan.crowded.nbytes


def test_spans_are_maximal_and_outside_whitespace_is_preserved(spark):
    input_texts = [
        "a b c d",
        " x\ta b c d\ny  z\n",
        "b  c d q\n\nr a b\nc\n",
        "p p p p",
    ]
    docs_df = make_docs_df(spark, input_texts)
    assert sorted(find_repeats(docs_df, 3).collect()) == [
        (1, 1, 5),
        (2, 0, 3),
        (2, 5, 8),
    ]
    texts = [row.text for row in sorted(remove_repeats(docs_df, 3).collect())]
    assert texts == ["a b c d", " x\ty  z\n", "q\n\nr", "p p p p"]


def test_remove_repeats_handles_edge_cases_and_column_name_conflicts(spark):
    column_names = ("document", "cuts", "kept", "id", "start")
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, make_edge_case_rows()), "n_words", *column_names
    )
    rows = collect_rows(remove_repeats(docs_df))
    assert_matches_brute_force(rows, make_edge_case_rows(), 13)
    assert [row["text"] for row in rows if row["doc_id"] == 1] == [None]
    assert_columns_preserved(rows, *column_names)
    assert remove_repeats(make_df(spark, DOCS_SCHEMA, [])).collect() == []


def test_substring_dedup_query_matches_reference_sql(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(
            (queries.SQL_FOLDER / "substring_dedup.sql").read_text()
        )
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(queries.substring_dedup(spark, sample_data), expected)
