"""Tests for main text extraction from HTML. All pages here are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudloom.llm import html_extraction, queries
from fraudloom.llm.starters.pages import generate_labelled_pages
from tests.compare import records
from tests.llm.corpus import (
    make_documents_df,
    collect_in_id_order,
    store,
    with_conflicting_columns,
)
from tests.llm.layouts import LAYOUTS, MISLEADING_LAYOUTS, page_and_text

ARTICLE_TEXT = (
    "The river rose overnight, and by morning the lower town was cut off from the road."
)
COMMENT_TEXT = (
    "I have lived here for forty years and never seen anything like it, not even once. "
    * 3
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'

PAGES = {
    None: "",
    "": "",
    "just  text": "just text",
    "<p>one<p>two": "one\ntwo",
    f"<nav>{MENU}</nav><div class=ad>{COMMENT_TEXT}</div><article></article><footer>© us</footer>": "",
    "<article><h1>A &amp; B</h1><p>caf&eacute;&nbsp;&#x1F600;\n &#00065; <b>bo</b>ld<br>1 < 2 &lt;p&gt;</article>": (
        "A & B\ncafé 😀 A bold 1 < 2 <p>"
    ),
    f'<head><title>T</title><style>p{{}}</style><body><ARTICLE><P title="a>b">{ARTICLE_TEXT}<script>x="</p>"</script>'
    "<!-- <p>hidden --></span><p>The end<p hidden>Secret</p><p>Cut <a href='": f"{ARTICLE_TEXT}\nThe end\nCut",
    f"<header><h1>Daily</h1></header><main><article><header><h1>Flood</h1></header><p>{ARTICLE_TEXT}</p>"
    f"<aside>{COMMENT_TEXT}</aside><ul><li>Boats<li>Sand</ul><p><a href=x>Map</a></p><form><label>Mail</label></form>"
    f"</article><section id=comments><article><p>{COMMENT_TEXT}</p></article></section></main>"
    f"<div class='cookie-banner'>{COMMENT_TEXT}</div>": f"Flood\n{ARTICLE_TEXT}\nBoats\nSand\nMap",
    f"<div>{MENU}</div><div><h2>Flood</h2><p>{ARTICLE_TEXT}</p><p>Yes.</p><p>{ARTICLE_TEXT}</p></div><div>Copyright 2020</div>": (
        f"Flood\n{ARTICLE_TEXT}\nYes.\n{ARTICLE_TEXT}"
    ),
    f"<div class=a1>{MENU}</div><div class=a2><h1>Flood</h1><div>{ARTICLE_TEXT}</div><div>{ARTICLE_TEXT}</div></div><div class=a3>"
    f"{f'<div class=a4><span>Kim wrote</span><p>{COMMENT_TEXT}</p></div>' * 4}</div>": f"Flood\n{ARTICLE_TEXT}\n{ARTICLE_TEXT}",
    f"<article><h1>Flood</h1><p>{ARTICLE_TEXT}</p><div class=comments>{f'<p>{COMMENT_TEXT}</p>' * 500}</div>": f"Flood\n{ARTICLE_TEXT}",
    f"<nav>{MENU}</nav><article>{f'<p>{ARTICLE_TEXT}' * 20_000}</article>": "\n".join(
        [ARTICLE_TEXT] * 20_000
    ),
    f"{'<div>' * 5000}<p>{ARTICLE_TEXT} &#{'9' * 5000};": f"{ARTICLE_TEXT} �",
}


@pytest.fixture(scope="module")
def model(spark):
    return html_extraction.train(generate_labelled_pages(spark))


def test_extracts_main_text_from_hand_written_pages(spark, model):
    pages_df = with_conflicting_columns(make_documents_df(spark, [*PAGES, *PAGES]))
    texts = collect_in_id_order(
        pages_df.withColumn("main", html_extraction.main_text(F.col("text"), model)),
        "main",
    )
    for text, expected in zip(texts, [*PAGES.values()] * 2, strict=True):
        assert text == expected


@pytest.mark.parametrize(
    ("layouts", "share"),
    [(MISLEADING_LAYOUTS, 1.0), (LAYOUTS, 0.9)],
    ids=["misleading", "usual"],
)
def test_extracts_full_article_without_boilerplate_from_layouts(
    spark, model, layouts, share
):
    pages, expected_texts = zip(*map(page_and_text, layouts))
    extracted_df = make_documents_df(spark, pages).withColumn(
        "main", html_extraction.main_text(F.col("text"), model)
    )
    mismatches = [
        layout
        for layout, actual, expected in zip(
            layouts, collect_in_id_order(extracted_df, "main"), expected_texts
        )
        if actual != expected
    ]
    assert len(mismatches) <= (1 - share) * len(layouts), mismatches


def test_empty_input_returns_no_rows(spark, model, data_root, tmp_path):
    data_dir = store(
        tmp_path, "pages", pq.read_table(data_root / "sf0.001/pages.parquet")[:0]
    )
    assert queries.page_texts(spark, data_dir, model).collect() == []


def test_exact_match_rate_on_held_out_pages_meets_threshold(spark, model):
    pages_df = generate_labelled_pages(spark, count=300, seed=1)
    assert (
        pages_df.filter(
            html_extraction.main_text(F.col("html"), model) == F.col("main_text")
        ).count()
        >= 0.93 * 300
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    expected = []
    for page in pq.read_table(data_root / "sf0.01/pages.parquet").to_pylist():
        blocks = re.search("(?s)<article>(.*)</article>", page["html"])[1].split("<p>")
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        records(queries.page_texts(spark, str(data_root / "sf0.01")))
    ) == sorted(expected)


def test_model_learns_from_custom_labels(spark):
    page = f"<article><p>{ARTICLE_TEXT}</p></article><aside><p>Wanted</p></aside>"
    training_df = spark.createDataFrame(
        [(page, "Wanted")] * 10 + [(None, None)], "html string, main_text string"
    )
    main_text_col = html_extraction.main_text(
        F.col("html"), html_extraction.train(training_df)
    )
    assert set(records(training_df.select(main_text_col))) == {("Wanted",), ("",)}
    assert training_df.limit(0).select(main_text_col).isEmpty()
