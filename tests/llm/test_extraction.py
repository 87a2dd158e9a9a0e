"""Tests for main-text extraction. The pages are synthetic, and some are deliberately malformed."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowloom.llm import queries
from flowloom.llm.boosting import fit_boosted_trees
from flowloom.llm.dom import Dom, node_features
from flowloom.llm.extraction import (
    select_content_nodes,
    extract_main_text,
    fit_extractor,
)
from flowloom.llm.page_layouts import labelled_page
from flowloom.sources.tables import local_frame
from tests.llm.support import read_column_by_id, generate_text
from tests.support import assert_rows, collect_rows

FIRST, SECOND, THIRD, NOISE = (generate_text(seed, 45) for seed in range(4))
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/about">About us</a></ul>'
HANDWRITTEN_PAGES = [
    f"""<header><h1>The Daily Site</h1><nav>{MENU_HTML}</nav></header><div id="cookieBanner">We use cookies. OK?</div>
    <main><article><h1>Title</h1><p>{FIRST}</p><div class="ad-unit">Buy it now</div><h2>Part two</h2><p>{SECOND}
    <p>{THIRD}</article><section id="comments"><h2>Replies</h2><div class="comment"><p>{NOISE}</p></div></section>
    </main><aside><p>{NOISE}</p></aside><form><label>Mail</label><button>Go</button></form><footer>© Site</footer>""",
    f"""<div class="top-menu">{MENU_HTML}</div><div class="post"><h1>Title</h1><div class="entry-content"><p>{FIRST}</p>
    <h3>Part two</h3><p>{SECOND}</p><p>{THIRD}</p></div><div class="share">{MENU_HTML}</div></div>
    <div class="commentList">{f'<div><b>Reader</b><p>{NOISE}</p></div>' * 9}</div><div id="footer">{NOISE}</div>""",
    f"""<div class="k1">{MENU_HTML}</div><div class="k2">Great offers today</div><div class="k3"><h1>Title</h1><p>{FIRST}</p>
    <h2>Part two</h2><p>{SECOND}</p><p>{THIRD}</p></div><div class="k4">Imprint {MENU_HTML}</div>""",
]


@pytest.fixture(scope="module")
def extract(spark):
    extractor = fit_extractor(local_frame(spark, [], "html string"))

    def extract_texts(pages):
        pages_df = local_frame(
            spark,
            [(*page, 0) for page in enumerate(pages)],
            "page_id long, html string, text int",
        )
        return [
            text
            for _, text in sorted(
                collect_rows(
                    extract_main_text(pages_df, extractor).select("page_id", "text")
                )
            )
        ]

    return extract_texts


def blocks(page):
    return [text for text in Dom([page]).texts if text]


def test_query_extracts_article_from_every_page(spark, data_dir):
    def extract_article(page):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in read_column_by_id(data_dir, "pages", "html").items()
    }
    result_df = queries.page_main_texts(spark, data_dir).drop("url")
    assert_rows(
        result_df, [(page_id, text, len(text)) for page_id, text in expected.items()]
    )


def test_extracts_main_text_from_handwritten_pages(extract):
    assert (
        extract(HANDWRITTEN_PAGES)
        == [f"Title\n{FIRST}\nPart two\n{SECOND}\n{THIRD}"] * 3
    )


def test_f1_score_on_held_out_layouts(extract):
    pages, expected_texts = zip(*map(labelled_page, range(200)), strict=True)
    pairs = [
        [set(text.split("\n")) for text in pair]
        for pair in zip(extract(pages), expected_texts, strict=True)
    ]
    assert (
        np.mean(
            [
                2 * len(actual & expected) / (len(actual) + len(expected))
                for actual, expected in pairs
            ]
        )
        > 0.96
    )


def test_handles_edge_case_pages(extract):
    long_page = "<article><h1>Long</h1>" + f"<p>{FIRST}</p>" * 5000
    actual = extract([None, "", "<<>></p><!--", "<div>" * 50_000, long_page, long_page])
    assert actual[:2] == ["", ""] and actual[3:] == [
        "",
        *["\n".join(["Long", *[FIRST] * 5000])] * 2,
    ]
    assert extract([]) == []


def test_learns_site_specific_rules_from_labelled_pages(spark):
    rows = [
        (
            f'<div class="wheat">{generate_text(seed, 9)}</div><div class="chaff">{NOISE}</div>',
            generate_text(seed, 9),
        )
        for seed in range(60)
    ]
    pages_df = local_frame(spark, rows, "html string, wanted string")
    extracted_df = extract_main_text(
        pages_df, fit_extractor(pages_df, "wanted", sample_pages=40, layouts=0)
    )
    assert extracted_df.filter("text = wanted").count() == 60


def test_text_is_decoded_and_split_into_blocks():
    page = """<title>no</title><script>"</p>no"</script><P title="a>b">one&nbsp; <b>t</b>wo\n&amp;lt; &#x41;<br>1 < 2
    <!-- <p>no --><button>no</button> end<li>item<li><svg/>next<style>no"""
    assert blocks(page) == ["one two &lt; A", "1 < 2 end", "item", "next"]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div <li> </ul> <td> <a\thref> <svg> > x &#1; ' = <!-- </".split(
                " "
            )
        )
    )
)
def test_arbitrary_markup_parses_to_tree_with_finite_features(fragments):
    dom = Dom(["".join(fragments), "<p>next page"])
    assert (
        np.isfinite(node_features(dom, {})).all()
        and (dom.end <= dom.end[dom.parent]).all()
    )
    assert dom.texts[-1] == "next page" and dom.depth[-1] == 2


def test_node_selection_maximizes_log_odds_under_parent_constraint():
    dom = Dom(["<div><p>a</p><p>b</p></div><ul><li>c</ul>"])
    masks = np.array(list(product([0, 1], repeat=len(dom.tags))))
    valid_masks = masks[(masks <= masks[:, dom.parent]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(200, len(dom.tags))):
        assert (
            select_content_nodes(dom, log_odds)
            == valid_masks[(valid_masks @ log_odds).argmax()]
        ).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6000))
    labels = (features[0] > 0.3) ^ (features[1] > -0.2)
    model = fit_boosted_trees(features[:, :5000], labels[:5000], trees=40)
    assert ((model.log_odds(features[:, 5000:]) > 0) == labels[5000:]).mean() > 0.93
