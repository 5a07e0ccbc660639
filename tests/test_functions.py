"""Test column expressions against Python reference implementations on synthetic data."""

import csv
import io
import itertools
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import numbers, records, rounding, text
from tests.awkward import EDGE_CASE_CELLS
from tests.support import make_df, collect_rows


def apply(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", zip(values))
    return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def generate_all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


INT64_BOUNDARY_VALUES = (2**63 - 1, 2**63, -(2**63), -(2**63) - 1)
CELLS = [
    *EDGE_CASE_CELLS,
    *generate_all_strings("07 +-.\n\x01", 4),
    *map(str, INT64_BOUNDARY_VALUES),
]


def test_parse_integer_accepts_only_valid_int64_strings(spark):
    def parse(cell):
        if (
            re.fullmatch(r"\s*[+-]?\d+\s*", cell or "", re.ASCII)
            and -(2**63) <= int(cell) < 2**63
        ):
            return int(cell)
        return None

    assert apply(spark, numbers.parse_integer, CELLS) == list(map(parse, CELLS))


def test_is_digits_accepts_only_ascii_digits(spark):
    expected = [bool(cell) and cell.isascii() and cell.isdigit() for cell in CELLS]
    assert apply(spark, numbers.is_digits, CELLS) == expected


def test_salvage_digits_keeps_only_ascii_digits(spark):
    cases = {
        "12a00": 1200,
        "-5": 5,
        "12.0": 120,
        "xx": 0,
        None: 0,
        "８": 0,
        "9" * 20: 0,
    }
    assert apply(spark, numbers.salvage_digits, cases) == list(cases.values())


def test_doubling_buckets_are_exact_at_every_power_of_two(spark):
    values = [2**exponent + delta for exponent in range(1, 63) for delta in (-1, 0, 1)]
    buckets = apply(spark, numbers.doubling_bucket, [-7, 0, *values], "bigint")
    assert buckets == [-1, 0, *(2 ** (value.bit_length() - 1) for value in values)]


def test_trim_name_removes_exactly_unicode_whitespace(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    trimmed = apply(spark, text.trim_name, [f"{c} {c}A B{c} " for c in characters])
    removed = {
        character for character, name in zip(characters, trimmed) if name == "A B"
    }
    assert removed == {c for c in characters if c.isspace()} - set("\x1c\x1d\x1e\x1f")


def test_trim_name_handles_long_whitespace_runs(spark):
    whitespace = "\t " * 200_000
    assert apply(
        spark, text.trim_name, [f"{whitespace}A{whitespace}B{whitespace}"]
    ) == [f"A{whitespace}B"]


def test_topic_names_are_sanitized(spark):
    assert apply(spark, text.topic_name, ["VALLE D'AOSTA", "A-B C"]) == [
        "VALLE_DAOSTA",
        "A-B_C",
    ]


def test_csv_fields_round_trip_through_join_and_split(spark):
    pairs = list(itertools.product(generate_all_strings('a,"\n\r', 2), repeat=2))
    line = records.join_record([F.col("a"), F.col("b")])
    fields = F.transform(records.split_record(line), records.unquote_field)
    result = make_df(spark, "a string, b string", pairs).select(line, fields).collect()
    assert [tuple(row[1]) for row in result] == pairs
    assert [
        tuple(next(csv.reader(io.StringIO(row[0], newline="")))) for row in result
    ] == pairs


def test_split_record_returns_null_for_malformed_quotes_or_extra_lines(spark):
    malformed = ['"a', '"a"b,c', "a\nb", "a\n\n", 'a,"b""']
    assert apply(spark, records.split_record, malformed) == [None] * len(malformed)


def exact_half_up(part, whole):
    scaled = Fraction(part, whole) * 10_000
    return int(scaled + Fraction(1 if scaled > 0 else -1, 2)) / 10_000


@pytest.mark.parametrize(
    ("mode", "in_python"),
    [
        (rounding.half_up, exact_half_up),
        (rounding.scaled_even, lambda part, whole: float(np.round(part / whole, 4))),
        (rounding.binary_even, lambda part, whole: round(part / whole, 4)),
    ],
)
def test_rounding_modes(spark, mode, in_python):
    denominators = (7, 32, 160, 800, 20_000, -160)
    fractions = [
        (part, whole) for whole in denominators for part in range(-200, 2 * abs(whole))
    ]
    fractions += [(5 * 10**13 + delta, 10**18) for delta in (-1, 0, 1)] + [(2**62, 1)]
    df = make_df(spark, "part bigint, whole bigint", [*fractions, (1, 0)])
    rounded = collect_rows(
        df.select(mode(F.col("part"), F.col("whole")).alias("ratio"))
    )
    assert [row["ratio"] for row in rounded] == [
        *itertools.starmap(in_python, fractions),
        None,
    ]
