"""Test benchmark decontamination against brute-force edit distance. All items are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import (
    PieceIndex,
    drop_contaminated,
    find_contamination,
    myers_distance,
)
from tests.llm.brute_force import substring_distance
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_table_rows

ITEMS_SCHEMA = "item_id bigint, text string"


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
@settings(deadline=None)
def test_myers_distance_matches_brute_force(pattern, text):
    assert myers_distance(pattern, text) == substring_distance(pattern, text)


@pytest.mark.parametrize("template_words", [0, 16])
@pytest.mark.parametrize(
    ("error_rate", "vocabulary"), [(0, 50), (0.25, 3), (0.25, 50), (0.5, 8)]
)
def test_index_finds_all_matches_within_error_rate(
    error_rate, vocabulary, template_words
):
    rng = random.Random(vocabulary)

    def draw_words(count):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]

    def draw_pad_length():
        return rng.randint(0, 4)

    def mutate(item):
        for _ in range(rng.randint(0, len(item) // 2)):
            pos = rng.randrange(len(item))
            item = (
                item[:pos]
                + draw_words(rng.randint(0, 1))
                + item[pos + rng.randint(0, 1) :]
            )
        return item

    template = draw_words(template_words)
    items = [template + draw_words(rng.randint(6, 24)) for _ in range(8)]
    texts = [
        draw_words(draw_pad_length()) + mutate(item) + draw_words(draw_pad_length())
        for item in items * 20
    ]
    table = pa.table(
        {"item_id": range(8), "text": [" ".join(item).encode() for item in items]}
    )
    index = PieceIndex.build(table, error_rate, min_words=6)
    actual = index.matches(
        pa.array([" ".join(text).encode() for text in texts])
    ).to_pylist()
    for text, matches in zip(texts, actual):
        distances = {n: substring_distance(item, text) for n, item in enumerate(items)}
        expected = {
            n: d for n, d in distances.items() if d <= error_rate * len(items[n])
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected


def test_shared_prefix_does_not_trigger_verification_of_every_item(monkeypatch):
    verified_patterns = []

    def spy_myers_distance(pattern, text):
        verified_patterns.append(pattern)
        return myers_distance(pattern, text)

    monkeypatch.setattr(decontamination, "myers_distance", spy_myers_distance)
    prefix = "which of the following is true of"
    items = [f"{prefix} {make_prose(seed, 30)}".encode() for seed in range(500)]
    index = PieceIndex.build(
        pa.table({"item_id": range(500), "text": items}), 0.25, min_words=6
    )
    texts = [
        f"{make_prose(-1, 50)} {prefix} {make_prose(-2, 50)}".encode(),
        b"quiz " + items[7],
    ]
    assert index.matches(pa.array(texts)).to_pylist() == [
        [],
        [{"item_id": 7, "distance": 0}],
    ]
    assert len(verified_patterns) < 10


@pytest.mark.parametrize("benchmark_bytes", [10**6, 80], ids=["at once", "in parts"])
def test_ignores_case_and_punctuation_and_handles_edge_case_items(
    spark, benchmark_bytes
):
    question = "Which große river flows through the old town of Examplia?"
    items = [
        (1, question),
        (1, question),
        (2, "Yes."),
        (3, None),
        (4, "?!"),
        (None, "一二三四五六七八"),
    ]
    texts = [
        "Quiz — “WHICH GROSSE RIVER” flows | through the old\ntown of Examplia… yes",
        "which river flows thru the old town of examplia",
        "which river runs through the town",
        "yes",
        "前一二三四五六七八后",
    ]
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    matches_df = find_contamination(
        make_docs_df(spark, texts), benchmark_df, benchmark_bytes=benchmark_bytes
    )
    expected = [[(1, 0)], [(1, 2)], [], [(2, 0)], [(None, 0)]]
    assert [row.matches for row in sorted(matches_df.collect())] == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, make_edge_case_rows()), "matches", "item_id"
    )
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(1, make_prose(6, 40))])
    clean_rows = collect_rows(drop_contaminated(docs_df, benchmark_df))
    assert [row["doc_id"] for row in clean_rows] == [1, 2, 3, 4, 5, 5, None, None, -7]
    assert_columns_preserved(clean_rows, "matches", "item_id")
    assert (
        drop_contaminated(make_df(spark, DOCS_SCHEMA, []), benchmark_df).collect() == []
    )
    assert drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [])).count() == len(
        make_edge_case_rows()
    )


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_data):
    items = [row["text"].lower() for row in read_table_rows(sample_data, "benchmark")]
    docs = read_table_rows(sample_data, "documents")
    expected = {
        d["doc_id"]: any(item in d["text"].lower() for item in items) for d in docs
    }
    flagged_df = queries.benchmark_contamination(spark, sample_data).select(
        "doc_id", "contaminated"
    )
    assert dict(flagged_df.collect()) == expected
