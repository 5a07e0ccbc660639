"""Helpers for building small test corpora. All words and languages are synthetic."""

import random

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "tu", "pe", "ri"],
    "bb": ["sch", "ung", "ber", "ötz", "ein", "ach", "ge"],
    "cc": ["eau", "oi", "que", "é", "ment", "vi", "le"],
}


def make_prose(seed, num_words, language="aa"):
    rng = random.Random(f"{seed}/{language}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_docs_df(spark, texts):
    return make_df(spark, DOCS_SCHEMA, enumerate(texts))


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicate rows and a duplicate id."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "one"),
        (5, make_prose(5, 40)),
        (5, make_prose(5, 40)),
        (5, make_prose(6, 40)),
        (None, make_prose(5, 40)),
        (None, None),
        (-7, "Ünï cöde \x00 ▁ 🗳\x1c" + make_prose(7, 20)),
        (2**63 - 1, make_prose(8, 400_000) + "\n" + make_prose(6, 40)),
    ]


def with_conflicting_columns(df, *names):
    """Add the named columns and one with a dotted name, all set to the sentinel 'mine'."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def assert_columns_preserved(rows, *names):
    assert rows and all(row[name] == "mine" for row in rows for name in (*names, "a.b"))
