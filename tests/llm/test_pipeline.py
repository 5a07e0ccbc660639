"""Test the corpus pipeline on synthetic duplicates, repeated passages and benchmark items."""

import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.llm.sentence_pieces import PieceModel, decode_pieces
from tests.llm.support import make_prose
from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "n_removed string, original string, score string"
)
PASSAGE = make_prose("passage", 60)
ITEM = make_prose("item", 24)


def write_corpus(data_dir, texts):
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 9 else "aa",
            None,
            len(text or ""),
            *["mine"] * 3,
        )
        for doc_id, text in texts
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    items = make_arrow_table("item_id bigint, text string", [(1, ITEM), (2, None)])
    pq.write_table(items, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    texts = [
        (1, make_prose(1, 30_000)),
        (1, make_prose(1, 30_000)),
        (2, make_prose(1, 30_000).replace(" ", "\n", 5) + " ka"),
        (3, None),
        (4, "12 34 !!"),
        (5, f"{make_prose(5, 200)}\n{PASSAGE}"),
        (6, f"{make_prose(6, 100)} {PASSAGE} {make_prose(-6, 100)}"),
        (7, PASSAGE),
        (8, f"{make_prose(8, 100)} {ITEM.replace(' ', ' mi ', 2)}"),
        (9, f" {make_prose(9, 30)}\n\n{make_prose(-9, 30)}\n"),
        (10, ""),
        (None, make_prose(11, 50)),
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, texts), str(tmp_path / "out")
    )

    stages = [
        pq.read_table(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert [stage.sort_by("doc_id")["doc_id"].to_pylist() for stage in stages] == [
        [1, 1, 2, 5, 6, 7, 8, 9, None],
        [1, 5, 6, 7, 8, 9, None],
        [1, 5, 6, 8, 9, None],
        [1, 5, 6, 9, None],
        [1, 5, 6, 9, None],
    ]
    assert all(
        stage.schema == make_arrow_table(DOCUMENTS_SCHEMA, []).schema
        for stage in stages[:-1]
    )
    expected = dict(texts) | {6: f"{make_prose(6, 100)} {make_prose(-6, 100)}"}
    for row in decode_pieces(encoded_df, PieceModel.load()).collect():
        assert (row.decoded, row.n_chars) == (expected[row.doc_id], len(row.decoded))
        assert row.n_removed == row.original == row.score == "mine"


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (encoded_df.columns[-2:], encoded_df.count()) == (
        ["token_ids", "n_tokens"],
        0,
    )
