"""Test that rows with duplicate or null ids stay distinct when their text CRC-32s collide."""

import zlib

import pytest

from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.llm.token_counts import count_tokens
from tests.llm.support import DOCS_SCHEMA
from tests.support import make_df

CRC32_COLLISION_PAIR = ("plumless", "buckeroo")


@pytest.mark.parametrize("doc_id", [None, 7])
def test_crc32_collision_is_not_treated_as_duplicate(spark, doc_id):
    assert len({zlib.crc32(text.encode()) for text in CRC32_COLLISION_PAIR}) == 1
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(doc_id, text) for text in CRC32_COLLISION_PAIR]
    )
    assert {row.text for row in drop_near_duplicates(docs_df).collect()} == set(
        CRC32_COLLISION_PAIR
    )


def test_substring_dedup_handles_colliding_rows_independently(spark):
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (1, CRC32_COLLISION_PAIR[0]),
            (7, CRC32_COLLISION_PAIR[0]),
            (7, CRC32_COLLISION_PAIR[1]),
        ],
    )
    deduplicated_df = remove_repeats(docs_df, window_words=1).select("doc_id", "text")
    assert sorted(deduplicated_df.collect()) == [
        (1, CRC32_COLLISION_PAIR[0]),
        (7, ""),
        (7, CRC32_COLLISION_PAIR[1]),
    ]


def test_counts_rare_tokens_separately_for_colliding_rows(spark):
    counts = count_tokens(
        make_df(spark, DOCS_SCHEMA, [(1, CRC32_COLLISION_PAIR[0])]), head_tokens=1
    )
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(None, text) for text in CRC32_COLLISION_PAIR]
    )
    rare_counts_df = counts.rare_tallies(docs_df, "doc_id", "text").select(
        "tokens", "known"
    )
    # Each row has one word plus an end-of-text token. Only one of the words is in the vocabulary.
    assert sorted(rare_counts_df.collect()) == [(2, 1), (2, 2)]
