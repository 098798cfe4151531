"""Tests for main-text extraction from HTML. All pages here are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from keyfold.llm import queries
from keyfold.llm.documents import TABLE_SCHEMAS
from keyfold.llm.extraction.blocks import split_blocks
from keyfold.llm.extraction.main_text import (
    Label,
    classify_block,
    extract_main_text,
    extract_page_text,
)
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import read_table_rows


def make_paragraph(topic, n_sentences=5):
    return " ".join(
        [f"The {topic} is one of the things that we saw in the valley."] * n_sentences
    )


ONE = make_paragraph("river")
TWO = make_paragraph("bridge")
OTHER = make_paragraph("remark", 4)
LINKS = "".join(f'<a href="/{name}">{name}</a> ' for name in ("Home", "World", "Sport"))
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>Brief.</p><p>{TWO}</p><p>The end.</p>"
)
EXPECTED_TEXT = f"Title {ONE} Part Brief. {TWO} The end."


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{LINKS}</header><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
        f"<main><article>{ARTICLE_HTML}<section id=comments><article>{OTHER}</article></section>",
        f"<main><div>Sign in today</div><article>{ARTICLE_HTML}</article><div><p>{OTHER}</div></main>",
        f'<div class="cookieNotice">{OTHER}</div><div>{ARTICLE_HTML}</div><div role=complementary>{OTHER}',
        f'<body class="sidebar-left"><div class="has-sidebar">{ARTICLE_HTML}<aside>{OTHER}</aside></div>',
        f'<div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div><div class=sidebar>{OTHER}</div>',
        f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><b>Ann</b><p>{OTHER}</p></div><div>© Paper",
        f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>Weather: fine<tr><td>{LINKS}</table>",
        f"<form><article>{ARTICLE_HTML}</article></form><form>{OTHER}<input><button>Go</button></form>",
        f"<article>{ARTICLE_HTML.replace('<h2>', f'<div class=ad>{OTHER}</div><h2>')}<p>{LINKS}</article>",
        f"<div>{ARTICLE_HTML.replace('<p>Brief', f'<ins class=advert>{OTHER}</ins><p>Brief')}</div>",
        f'<script>x = "</p>"</script>{ARTICLE_HTML}<!-- <p>{OTHER} --><p hidden>{OTHER}<style>p{{}}',
        f"<article><header><h1>Title</h1></header>{ARTICLE_HTML.removeprefix('<h1>Title</h1>')}</article>",
        f'<article class="post comments-open">{ARTICLE_HTML}<div id=comments>{OTHER}</article><div>Hi',
        f'<div>Skip</div><div class="layout-sidebar"><div>{ARTICLE_HTML}</div><div class=sidebar>{OTHER}',
        f"<form id=page><div>{LINKS}</div><div>{ARTICLE_HTML}</div><form>{OTHER}</form></form>",
        f"<main hidden>{OTHER}</main><template><main>{OTHER}</main></template><main>{ARTICLE_HTML}</main>",
        f"<article>{ARTICLE_HTML}<script src=/a/>x = 1</script><video>No video.</video></article>",
        f"<article>{ARTICLE_HTML}<form><div class=post-box>Name</div></form><div role=search>Find</div>",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "block, label",
    [
        (ONE, Label.GOOD),
        (make_paragraph("hill", 2), Label.NEAR_GOOD),
        ("Brief.", Label.AMBIGUOUS),
        ("shoes boots sandals " * 20, Label.AMBIGUOUS),
        (f'<a href="/">{ONE}</a>', Label.BAD),
    ],
)
def test_classifies_blocks_by_length_stop_words_and_link_density(block, label):
    assert [
        classify_block(parsed_block) for parsed_block in split_blocks(f"<p>{block}")
    ] == [label]


def test_ambiguous_block_is_classified_by_adjacent_blocks():
    page = "".join(
        f"<div>{text}</div>" for text in (LINKS, "Out", LINKS, ONE, "In", TWO, LINKS)
    )
    assert extract_page_text(page) == f"{ONE} In {TWO}"


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><P TITLE='a>b'> x<b>y</b>&amp;lt;&#233;&#x41;\n\t1 < 2<br>z</i></article>"
    assert extract_page_text(page) == "xy&lt;éA 1 < 2 z"


def test_removes_hidden_text_without_adding_whitespace():
    assert (
        extract_page_text("<article><p>un<span hidden>seen</span>broken</article>")
        == "unbroken"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=masthead><h1>Site</h1></div><div class=sidebar>{OTHER}</div>",
        f"<article></article><div id=comments><article><p>{OTHER}</article></div>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_page_text(page) == ""


@pytest.mark.parametrize("piece", ["</script ", "<a", "= ", "<a b='x ", "<!--", "<h1>"])
def test_parses_unclosed_markup_in_linear_time(piece):
    start_time = time.process_time()
    assert (
        extract_page_text("<script>" + piece * 50_000)
        == extract_page_text("<a " + piece * 50_000)
        == ""
    )
    assert time.process_time() - start_time < 5


def test_handles_deep_nesting_and_oversized_entities():
    assert extract_page_text("<article>" + "<div><b>word " * 50_000) == " ".join(
        ["word"] * 50_000
    )
    assert extract_page_text(f"<p>&#{'9' * 5000};") == "�"


HTML_FRAGMENTS = """< > </ /> <!-- --> <p> </p> <a href=x> </a> <li> <td> <nav> <h1> <article> <script>
    & x ' ="""


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), " ", ONE]), max_size=30))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_query_returns_article_text_for_each_page(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(queries.page_main_text(spark, sample_dir)) == sort_rows(
        expected
    )


def test_preserves_edge_case_rows(spark):
    pages = [(None, None, None), (1, "a", ""), (2, "b", "<p>😀"), (2, "b", "<p>😀")]
    pages_df = spark.createDataFrame(pages, TABLE_SCHEMAS["pages"]).withColumn(
        "text", lit(0)
    )
    actual = collect_rows(extract_main_text(pages_df), "page_id", "text")
    assert actual == [(None, ""), (1, ""), (2, "😀"), (2, "😀")]
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []
