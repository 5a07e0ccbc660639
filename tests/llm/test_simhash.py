"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    LANE_ROWS,
    drop_near_duplicates,
    fingerprint,
    fingerprint_components,
    lane_masks,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_table_rows


def expected_groups(rows):
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    for group in brute_force.find_connected_components(
        [value for _, value in fingerprints], 3
    ):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, min_doc_id) for member in members)


def test_short_text_fingerprint_equals_single_shingle_hash(spark):
    fingerprints_df = make_docs_df(spark, [" Two\tWÖRDS\n"]).select(
        fingerprint(F.col("text"))
    )
    assert fingerprints_df.first() == spark.sql("SELECT xxhash64('two wÖrds')").first()


def test_fingerprint_handles_long_words_and_whitespace_runs(spark):
    whitespace = " " * 600_000
    long_word = "X" * 600_000
    texts = [whitespace.join("abcdef"[:count]) for count in range(1, 7)] + [
        f"a {long_word} b c {long_word}{whitespace}"
    ]
    fingerprints = (
        make_docs_df(spark, texts).select(fingerprint(F.col("text"))).collect()
    )
    assert [value % 2**64 for (value,) in fingerprints] == list(
        map(brute_force.simhash, texts)
    )


@pytest.mark.parametrize(
    ("count", "lanes_each"), [(0, 4), (10**9, 4), (10**11, 10), (10**13, 20)]
)
def test_lane_masks_bound_bucket_size_without_false_negatives(count, lanes_each):
    masks = lane_masks(count, radius=3)
    assert len(masks) == lanes_each
    assert all(count / 2 ** mask.bit_count() <= LANE_ROWS for mask in masks)
    for diff_bits in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert any(not mask & diff_bits for mask in masks)


@pytest.mark.parametrize(
    ("radius", "lane_rows", "tile_rows"), [(3, 200, 8), (6, 10**6, 2048), (10, 1, 64)]
)
def test_components_match_brute_force_for_chains_and_dense_clusters(
    spark, radius, lane_rows, tile_rows
):
    rng = random.Random(4)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, 7, 2**63, 2**64 - 1]
    for _ in range(300):
        values.append(
            flip_random_bits(
                values[-1], rng.choice([1, radius, radius, radius + 1, 30])
            )
        )
    values += [flip_random_bits(values[-1], rng.randint(1, 4)) for _ in range(300)]
    fingerprints_df = make_df(
        spark, "fingerprint bigint", {((v + 2**63) % 2**64 - 2**63,) for v in values}
    )

    components = defaultdict(set)
    for row in fingerprint_components(
        fingerprints_df, radius, lane_rows, tile_rows
    ).collect():
        components[row.component].add(row.fingerprint % 2**64)
    expected = {
        group
        for group in brute_force.find_connected_components(values, radius)
        if len(group) > 1
    }
    assert set(map(frozenset, components.values())) == expected


def test_near_duplicate_groups_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text and text[-200_000:]) for doc_id, text in make_edge_case_rows()
    ] + [(None, "alone")]
    groups = near_duplicate_groups(make_df(spark, DOCS_SCHEMA, rows)).collect()
    actual = Counter(
        (doc_id, value % 2**64, min_doc_id) for doc_id, value, min_doc_id in groups
    )
    assert actual == Counter(expected_groups(rows))


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    column_names = ("document", "copy", "fingerprint", "first")
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [*make_edge_case_rows(), (None, "alone")]),
        *column_names,
    )
    deduped_rows = collect_rows(drop_near_duplicates(docs_df))
    assert Counter(row["doc_id"] for row in deduped_rows) == Counter(
        [1, 4, 5, 5, -7, 2**63 - 1, None]
    )
    assert list(deduped_rows[0]) == docs_df.columns
    assert_columns_preserved(deduped_rows, *column_names)
    assert drop_near_duplicates(make_df(spark, DOCS_SCHEMA, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, tiny_data):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_data, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id in expected_groups(rows)
    ]
    assert sorted(queries.simhash_groups(spark, tiny_data).collect()) == sorted(
        expected
    )
