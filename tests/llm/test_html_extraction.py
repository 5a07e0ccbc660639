"""Tests for main-text extraction. All pages, comments and malformed markup are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    main_text,
)
from tests.llm.support import (
    assert_columns_preserved,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_table_rows

BLOCKS = [make_prose(1, 60), "Short.", make_prose(2, 45), make_prose(3, 80), "End."]
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS)
ARTICLE = " ".join(["Title", *BLOCKS])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_prose(n, 2)}</a>' for n in range(12))
    + "</ul>"
)
BLURB = make_prose(4, 14)
COMMENT = make_prose(5, 300)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{BLURB}</header><nav>{MENU}</nav><main><article>
        <header><h1>Title</h1></header><aside>{BLURB}</aside>{BODY}
        <footer>{BLURB}</footer></article>
        <section id="comments"><article><p>{COMMENT}</p></article></section></main>
        <form><label>{BLURB}</label><textarea>x</textarea></form>""",
    "named divisions": f"""<div class="page has-sidebar"><div class="cookieNotice">{BLURB}</div>
        <div class="post"><div class="post-header"><h1>Title</h1></div><div class="text">
        <div class="ad-slot">{BLURB}</div>{BODY}</div></div>
        <div class="sidebar"><p>{COMMENT}</p></div></div>""",
    "nameless divisions": f"""<div>{BLURB}</div><div>{MENU}</div><div><h1>Title</h1>{BODY}</div>
        <div><div><b>Ann</b><p>{BLURB}</p></div><div><b>Bo</b><p>{BLURB}</p></div></div>""",
    "one container": f"""<div class="box">{MENU}</div><div class="box"><h1>Title</h1>
        <p>{BLOCKS[0]}<div>Buy it <a>here</a> today</div><p>{"<p>".join(BLOCKS[1:])}
        <div><a>Ann</a> wrote:<p>{COMMENT}</div><div><a>Bo</a> wrote:<p>{COMMENT}</div></div>
        <div class="box">Small print</div>""",
    "flat": f"<div>{BLURB}</div>{MENU}<h1>Title</h1>{BODY}{MENU}<div>(c) Example</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<td>{BLURB}<tr><td>{BLURB}</table>",
    "in a form": f"<form><div>{MENU}</div><div><h1>Title</h1>{BODY}</div></form>",
    "line breaks": f"{MENU}<div><h1>Title</h1>{'<br><br>'.join(BLOCKS)}</div><div>{BLURB}</div>",
    "in parts": f"""{MENU}<h1>Title</h1><div class="part"><p>{BLOCKS[0]}<p>{BLOCKS[1]}</div>
        <div class="x">{BLURB}</div><div class="part"><p>{"<p>".join(BLOCKS[2:])}</div>""",
    "in sections": f"""<main><h1>Title</h1><p>{BLOCKS[0]}</p><div><p>{BLOCKS[1]}<p>{BLOCKS[2]}
        <p>{BLOCKS[3]}</div><p>{BLOCKS[4]}</p></main><div>{BLURB}</div>""",
    "listed comments": f"""<div><h1>Title</h1>{BODY}</div>
        <div><ol>{f"<li><a>Ann</a><p>{COMMENT}</p></li>" * 9}</ol></div>""",
    "one-line comments": f"""<div><h2>Title</h2>{BODY}</div>
        <div>{f"<div><b>Ann</b> {COMMENT} <a>Reply</a></div>" * 9}</div>""",
    "advert in bare text": f"""{MENU}<div><h1>Title</h1>{BLOCKS[0]}<div>{BLURB} <a>Buy now</a></div>
        {"<br>".join(BLOCKS[1:])}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>T</title><style>p{}</style><script>var t="<p>x</p>"</script></head>'
    assert main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize(
    "part",
    [
        "<div><h3>Part</h3> <p>{}</p></div>",
        "<div><div>See <a>this</a> {}</div></div>",
        "<div>{} <a>[1]</a></div>",
        "<ul><li>About <a>this</a> <ul><li>{0}</ul> <li>About <a>that</a> <ul><li>{0}</ul></ul>",
    ],
    ids=["nameless sections", "wrapped divisions", "citation marks", "nested lists"],
)
def test_keeps_all_article_sections_with_repeated_markup(part):
    body = " ".join(part.format(make_prose(i, 20 + 15 * i)) for i in range(8))
    page = f"<div>{MENU}</div><div><h1>Title</h1>{body}</div><div><h3>About</h3>{BLURB}</div>"
    assert main_text(page) == "Title " + re.sub("<[^>]*>", "", body)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b \n&#233;<b>t</b>&eacute; <a href=x>go</a> on</p>",
            "a&b été go on",
        ),
        ("plain text", "plain text"),
        (f"{MENU}<div>{BLOCKS[0]}</div><p>Small print</p>", BLOCKS[0]),
        (
            "<p>seen<span hidden>not</span><!-- nor --><p style='display: none'>no<p>too",
            "seen too",
        ),
        ("<nav><a>Home</a></nav><footer>Small print</footer>", ""),
        ("</div><![bogus <p>x</p>&#" + "9" * 5000 + ";", "x �"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "no markup",
        "one block",
        "hidden",
        "only furniture",
        "broken",
        "deep",
    ],
)
def test_handles_minimal_and_malformed_pages(page, text):
    assert main_text(page) == text


TAGS = "p div td tr li a nav main article h1 form svg br script table section".split()
TOKENS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
TOKENS += ["x", BLURB, "<", "&", "<b hidden>"]


@given(st.lists(st.sampled_from(TOKENS), max_size=30))
@settings(max_examples=500, deadline=None)
def test_normalizes_whitespace_for_arbitrary_markup(tokens):
    text = main_text("".join(tokens))
    assert text == " ".join(text.split())


def test_smoothing_and_clustering_separate_dense_region_from_isolated_line():
    ratios = np.array([1, 1, 1, 60, 1, 1, 1, 1, 1, 1, 300, 2, 400, 350], float)
    smoothed = gaussian_smooth(ratios, 1.0)
    is_dense = smoothed >= cluster_threshold(smoothed)
    assert smoothed.sum() == pytest.approx(ratios.sum())
    assert is_dense[10:].all() and not is_dense[:9].any()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_page = f"<article>{BODY * 3000}</article>"
    pages_df = make_df(
        spark, "page_id bigint, html string", [(1, None), (1, ""), (None, long_page)]
    )
    rows = collect_rows(
        extract_main_text(with_conflicting_columns(pages_df, "result", "text"))
    )
    assert [row["text"] for row in rows] == ["", "", " ".join(BLOCKS * 3000)]
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert_columns_preserved(rows, "result")
    assert extract_main_text(pages_df.filter("page_id < 0")).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    def extract_article(page):
        inner_html = re.search("<article>(.*?)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_table_rows(sample_data, "pages")
    }
    extracted_df = queries.html_main_text(spark, sample_data).select("page_id", "text")
    assert dict(extracted_df.collect()) == expected
