"""Test subword encoding against the SentencePiece unigram model and with round trips."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.double_array import DoubleArrayTrie
from tallyhouse.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def encode(model, texts):
    return model.encode(pa.array([text.encode() for text in texts], pa.binary()))


def write_unigram_model(path, scores):
    """Write a protobuf model file with byte fallback and no normalization, and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<fBB", score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    keep_spaces = encode_field(3, b"\x20\x00")
    path.write_bytes(b"".join([*pieces, byte_fallback, keep_spaces]))
    return str(path)


def test_unigram_encoding_matches_sentencepiece(tmp_path):
    rng = random.Random(3)
    corpus = ("▁" + make_prose(1, 300, "bb")).replace(" ", "▁")
    starts = rng.choices(range(len(corpus)), k=400)
    scores = {corpus[i : i + rng.randint(1, 7)]: rng.uniform(-12, -2) for i in starts}
    path = write_unigram_model(tmp_path / "made_up.model", scores)
    texts = [make_prose(n, 12, "bb") for n in range(40)] + [
        "",
        " ",
        "  ein  Ж\n🗳ötz ",
        "<unk><0x41>",
    ]
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    assert encode(PieceModel.load(path), texts).to_pylist() == reference.encode(texts)


def test_selects_highest_scoring_segmentation(model):
    scores = dict(zip(model.surfaces.to_pylist()[259:], model.log_scores[259:]))
    for text in [
        "The quick  brown fox, 1984.",
        "internationalization",
        make_prose(2, 20, "cc"),
    ]:
        data, best = b" " + text.encode(), [0.0]
        for end in range(1, len(data) + 1):
            best.append(
                max(best[i] + scores.get(data[i:end], -np.inf) for i in range(end))
            )
        assert model.log_scores[
            encode(model, [text])[0].as_py()
        ].sum() == pytest.approx(best[-1])


def test_rank_based_scores_encode_common_words_as_single_tokens(model):
    ids = encode(model, ["Hello world"])[0].as_py()
    assert model.surfaces.take(ids).to_pylist() == [b" Hello", b" world"]


@given(st.lists(st.text() | st.text(" a▁\n<s>"), min_size=1, max_size=5))
@settings(max_examples=150, deadline=None)
def test_arbitrary_texts_round_trip(model, texts):
    assert [
        text.decode() for text in model.decode(encode(model, texts)).to_pylist()
    ] == texts


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=40), st.binary(max_size=5))
@settings(deadline=None)
def test_trie_search_matches_brute_force(keys, noise):
    entries = {key: n for n, key in enumerate(keys)}
    data = noise.join(keys) + noise
    limits = np.full(len(data), len(data))
    matches = DoubleArrayTrie.build(entries).matches(
        np.frombuffer(data, np.uint8), limits
    )
    actual = {match for _, starts, values in matches for match in zip(starts, values)}
    offsets = range(len(data))
    assert actual == {
        (i, entries[k]) for k in keys for i in offsets if data.startswith(k, i)
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [*make_edge_case_rows(), (8, "a" * 70_000), (9, " " * 3000)]
    )
    encoded_df = encode_pieces(
        with_conflicting_columns(docs_df, "token_ids", "decoded", "ids"), model
    )
    rows = collect_rows(decode_pieces(encoded_df, model))
    assert len(rows) == docs_df.count()
    assert all(row["decoded"] == (row["text"] or "") for row in rows)
    assert [row["n_tokens"] for row in rows[:2]] == [0, 0]
    assert_columns_preserved(rows, "ids")
    assert encode_pieces(make_df(spark, DOCS_SCHEMA, []), model).collect() == []


def test_invalid_ids_decode_to_placeholders(spark, model):
    arrays_sql = "NULL, array(1, 2), array(1, 0, NULL, 99999), array(3 + 255)"
    decoded_df = decode_pieces(
        spark.sql(f"SELECT explode(array({arrays_sql})) AS token_ids"), model
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "⁇  ⁇  ⁇ ", "�"]


def test_every_sample_document_round_trips(spark, sample_data):
    counts_df = (
        queries.sentence_pieces(spark, sample_data).groupBy("round_trip").count()
    )
    assert counts_df.collect() == [(True, 1000)]
