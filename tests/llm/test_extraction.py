import re
from html import unescape
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatsieve.llm import queries
from chatsieve.llm.dom import DomForest
from chatsieve.llm.extraction import ContentExtractor, select_content_nodes
from chatsieve.llm.layouts import practice_page, generate_synthetic_pages
from tests.llm.support import get_physical_plan, generate_prose

TITLE = "A day at the harbour"
FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 45)
NOISE = generate_prose(3, 25)
REMARK = generate_prose(4, 90)
STORY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU = "<ul>" + "<li><a href='/a'>Section</a>" * 5 + "</ul>"

# Handwritten pages, independent of the training layouts. All contain the same article.
PAGES = {
    "semantic": f"<header><h1><a href=/>Site</a></h1><nav>{MENU}</nav></header><main><article>{STORY}</article>"
    f"<section id=comments><article><p>{REMARK}</article></section></main><aside><p>{NOISE}</aside><footer>{NOISE}",
    "classes": f"<div id=topMenu>{MENU}</div><div class='cookie-notice'><p>{NOISE}</p></div><div class=post>{STORY}"
    f"</div><div class='user_comments'><div><p>{REMARK}</p></div><div><p>{REMARK}</p></div></div>",
    "nameless": f"<div>{MENU}</div><div><div>{STORY}</div><div><h3>More</h3>{MENU}</div></div><div>© Site</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}</table><div><a>Imprint</a> 2001</div>",
    "interrupted": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class=ad>{NOISE}</div><aside>{NOISE}"
    f"</aside><form><p>{NOISE}</p><button>Go</button></form><p>{SECOND}<p style='display: none'>{NOISE}</article>",
    "one form": f"<body class=no-sidebar><form><nav>{MENU}</nav><div>{STORY}</div><footer>{NOISE}</footer></form>",
    "bare": STORY,
}


@pytest.fixture(scope="module")
def extractor(spark):
    return ContentExtractor(generate_synthetic_pages(spark))


def run_extractor(extractor, html: str) -> str:
    return extractor.extract([html.encode()])[0].as_py()


def test_extracts_articles_from_sample_pages(spark, tables):
    def extract_article(html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pq.read_table(f"{tables}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            extract_article(page["html"]),
            len(extract_article(page["html"])),
        )
        for page in pages
    ]
    assert sorted(queries.page_texts(spark, tables).collect()) == sorted(expected)


@pytest.mark.parametrize("style", PAGES)
def test_extracts_article_across_markup_styles(extractor, style):
    assert run_extractor(extractor, PAGES[style]) == f"{TITLE} {FIRST} {SECOND}"


def test_generalizes_to_unseen_layouts(extractor):
    pages = [practice_page(seed).encode() for seed in range(10**6, 10**6 + 400)]
    forest = DomForest(pages)
    content_mask = forest.annotated_as_main[forest.owner]
    char_counts = [len("".join(piece.split())) for piece in forest.pieces]
    expected_lengths = np.bincount(
        forest.page[forest.owner], char_counts * content_mask, len(pages)
    )
    unannotated_pages = [re.sub(rb' data-extract="\w+"', b"", page) for page in pages]
    actual_lengths = np.array(
        [
            len(text.replace(" ", ""))
            for text in extractor.extract(unannotated_pages).to_pylist()
        ]
    )
    assert np.mean(actual_lengths == expected_lengths) > 0.9


def test_decodes_entities_normalizes_whitespace_and_strips_scripts(extractor):
    html = (
        f"<title>No</title><article><h1>Fish &amp;\n chips</h1><p title='a>b'>un<b>bro</b>ken&nbsp;&#233; 1 < 2"
        f"<script>var p = '</p>';</script><!-- <p>no</p> --> &lt;b&gt;<STYLE>p {{}}</STYLE><p>{FIRST}<br>end</article>"
    )
    assert (
        run_extractor(extractor, html)
        == f"Fish & chips unbroken é 1 < 2 <b> {FIRST} end"
    )


@settings(max_examples=50, deadline=None)
@given(st.lists(st.floats(-5, 5), min_size=8, max_size=8, unique=True))
def test_selects_highest_scoring_consistent_node_set(logits):
    forest = DomForest([b"<div>a<p>b</p><ul><li>c<li>d</ul></div><p>e</p>"])
    children = [
        np.flatnonzero((forest.parent == node) & (forest.depth > 0))
        for node in range(8)
    ]
    all_masks = map(np.array, product([False, True], repeat=8))
    consistent_masks = [
        mask
        for mask in all_masks
        if all(mask[n] == mask[c].any() for n, c in enumerate(children) if len(c))
    ]
    selected_mask = select_content_nodes(forest, np.array(logits))
    assert any((selected_mask == mask).all() for mask in consistent_masks)
    assert selected_mask @ logits == pytest.approx(
        max(mask @ logits for mask in consistent_masks), abs=1e-9
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / <p> </p> <a> <li> <span hidden> </span> <!-- ' = a &# &#x110000; é".split()
        )
    )
)
def test_arbitrary_markup_yields_normalized_text_independent_of_batch(
    extractor, fragments
):
    html = "".join(fragments)
    text = run_extractor(extractor, html)
    assert (
        text
        == " ".join(text.split())
        == extractor.extract([STORY.encode(), html.encode()])[1].as_py()
    )


def test_handles_edge_case_rows(spark, extractor):
    long_page = (
        f"<nav>{MENU}</nav><article><h1>{TITLE}</h1>{f'<p>{FIRST}' * 5000}</article>"
    )
    nested_page = f"<article><h1>{TITLE}</h1>{'<div>' * 3000}<p>{FIRST}<p>{SECOND}"
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        STORY,
        STORY,
        long_page,
        nested_page,
        f"<script>{FIRST}",
        f"<nav>&#{'9' * 5000};",
    ]
    pages_df = spark.createDataFrame(
        [(*page, "extra") for page in enumerate(pages)],
        "at INT, html STRING, text STRING",
    )
    result_df = pages_df.withColumn("text", extractor.main_text())
    article_text = f"{TITLE} {FIRST} {SECOND}"
    texts = [row.text for row in sorted(result_df.collect())]
    assert texts == [
        "",
        "",
        "",
        article_text,
        article_text,
        TITLE + f" {FIRST}" * 5000,
        article_text,
        "",
        "",
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert pages_df.limit(0).select(extractor.main_text()).collect() == []
