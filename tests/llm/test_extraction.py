"""Test main text extraction on hand-written pages with synthetic text and on layouts held out from training."""

import html
import re
from itertools import compress
from random import Random

import numpy as np
import pytest

from farelane.llm.extraction import examples
from farelane.llm.extraction.blocks import split_blocks
from farelane.llm.extraction.examples import generate_example_pages
from farelane.llm.extraction.features import BlockFeatures, extract_block_features
from farelane.llm.extraction.main_text import (
    default_block_tree,
    extract_main_text,
    train_block_tree,
)
from farelane.llm.queries import page_main_text
from tests.comparing import assert_same_rows
from tests.llm.corpus import query_corpus, random_prose, with_passthrough_columns
from tests.odd_tables import make_df

FIRST, SECOND, COMMENT = (random_prose(Random(seed), 45) for seed in range(3))
NAV_LINKS_HTML = "<ul><li><a href='/a'>Home</a><li><a href='/b'>World news</a><li><a href='/c'>About us</a></ul>"
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><h2>Next</h2><p>Yes.</p><p>See <a href=/x>this</a> {SECOND}</p>"
MAIN_TEXT = f"A title\n{FIRST}\nNext\nYes.\nSee this {SECOND}"

LAYOUTS = {
    "elements": f"""<header><h1>The Site</h1><nav>{NAV_LINKS_HTML}</nav></header><div class="cookie-bar">We use cookies.</div>
        <main><article>{ARTICLE_HTML}<footer>Filed under news</footer></article>
        <section id=comments><article><p>{COMMENT}</p></article></section></main>
        <aside><p>{COMMENT}</p></aside><form><label>Your name</label><input></form><footer>{COMMENT}</footer>""",
    "class names": f"""<div id="topNav">{NAV_LINKS_HTML}</div><div class="layout with-sidebar"><div class="post">{ARTICLE_HTML}
        <div class="share">Share this story with all your friends</div></div>
        <div class="sidebar"><p>{COMMENT}</p></div></div>
        <div class="comment"><div class="content"><p>{COMMENT}</p></div></div><div class="footer">Imprint</div>""",
    "no marks": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "one form around all": f"<form><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article></form>",
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><div><h3>2 replies</h3><div><p>{COMMENT}</p></div></div>",
    "bare": ARTICLE_HTML,
    "a topic like furniture": f'<article class="post category-social">{ARTICLE_HTML}</article><div class=ad>{COMMENT}</div>',
}

# Pages with misleading or missing semantic markup, each mapped to its expected main text blocks.
INLINE_NAV_HTML = (
    "<a href=/>Home</a> | <a href=/>World news</a> | <a href=/>About us</a>"
)
TWO_PARAGRAPHS_HTML = f"<p>{FIRST}</p><p>{SECOND}</p>"
MISLEADING_MARKUP_CASES = {
    f'<article class="post category-social"><h2>A title</h2>{TWO_PARAGRAPHS_HTML}</article>': [
        "A title",
        FIRST,
        SECOND,
    ],
    f'<h1>A title</h1><article class="post comments-open">{TWO_PARAGRAPHS_HTML}</article>': [
        "A title",
        FIRST,
        SECOND,
    ],
    f"""<article><p>{FIRST}</p><section id="related-work"><h2>Related work</h2><p>{COMMENT}</p></section>
        <div class="related-posts"><h2>Read on</h2>{NAV_LINKS_HTML}</div><p>{SECOND}</p></article>""": [
        *(FIRST, "Related work", COMMENT, SECOND)
    ],
    f"""<article><h1>A title</h1><p>{FIRST} <span class="advert">BUY <span>IT</span> NOW</span>
        <span hidden>unseen</span>{SECOND}</p></article>""": [
        "A title",
        f"{FIRST} {SECOND}",
    ],
    f'<nav>{NAV_LINKS_HTML}</nav><div class="content-sidebar-wrap">{TWO_PARAGRAPHS_HTML}</div>': [
        FIRST,
        SECOND,
    ],
}
NON_SEMANTIC_MARKUP_CASES = {
    f"The Site<br>{INLINE_NAV_HTML}<br>{FIRST}<br>Yes, it is.<br>{SECOND}<br>{INLINE_NAV_HTML}<br>Imprint": [
        FIRST,
        "Yes, it is.",
        SECOND,
    ],
    f"<p>{INLINE_NAV_HTML}<h1>A title</h1>{TWO_PARAGRAPHS_HTML}<p>{INLINE_NAV_HTML}<p>All rights reserved": [
        "A title",
        FIRST,
        SECOND,
    ],
    f"<article><p>{FIRST}</p>{NAV_LINKS_HTML}<ul><li>One thing<li>Another</ul></article>": [
        FIRST,
        "One thing",
        "Another",
    ],
}


@pytest.fixture(scope="module")
def tree():
    return default_block_tree()


def accuracy(tree, pages):
    is_correct = []
    for page, main_text in pages:
        blocks = split_blocks(page)
        labels = [block.text in main_text.split("\n") for block in blocks]
        is_correct += list(
            (tree.predict(extract_block_features(blocks)) >= 0.5) == labels
        )
    return np.mean(is_correct)


def extract(spark, pages, tree=None):
    pages_df = make_df(spark, list(enumerate(pages)), "page_id bigint, html string")
    return [
        row.text
        for row in extract_main_text(pages_df, tree).orderBy("page_id").collect()
    ]


def test_extracts_article_from_every_layout(spark):
    assert dict(zip(LAYOUTS, extract(spark, LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, MAIN_TEXT
    )


def test_handles_misleading_and_non_semantic_markup(spark):
    pages = MISLEADING_MARKUP_CASES | NON_SEMANTIC_MARKUP_CASES
    assert [text.split("\n") for text in extract(spark, pages)] == list(pages.values())


def test_removes_comments_and_cookie_banners_regardless_of_length(spark):
    articles = {
        f"<article><h1>A title</h1><p>{FIRST}</p></article>": f"A title\n{FIRST}",
        f"<article>{TWO_PARAGRAPHS_HTML}</article>": f"{FIRST}\n{SECOND}",
        f"<div>{ARTICLE_HTML}</div>": MAIN_TEXT,
    }
    pages = {
        f"<div id=cookie-banner><p>{f'{COMMENT} ' * count}</div><nav>{NAV_LINKS_HTML}</nav>{article}"
        f"<div class=comments>{f'<div><p>{COMMENT} {COMMENT}</p></div>' * count}</div>": main_text
        for article, main_text in articles.items()
        for count in (2, 20, 500)
    }
    assert extract(spark, pages) == list(pages.values())


@pytest.mark.parametrize(
    ("words", "link_density"), [(0, 0), (5, 0), (40, 0), (20, 0.3), (2, 1)]
)
def test_predictions_depend_on_word_count_and_link_density(tree, words, link_density):
    assert BlockFeatures._fields[tree.feature[0]] == "link_density"
    for page, main_text in NON_SEMANTIC_MARKUP_CASES.items():
        blocks = split_blocks(page)
        features = extract_block_features(blocks)
        features[:, :6] = [words, link_density] * 3
        assert [
            block.text for block in compress(blocks, tree.predict(features) >= 0.5)
        ] != main_text


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\t b&nbsp;c </p><p>d<br>e", ["a b c", "d", "e"]),
        (
            "<P>un<B>brok</B>en &amp;lt; &#233;&#x41;&copy; 1 < 2",
            ["unbroken &lt; éA© 1 < 2"],
        ),
        (
            '<script>var end = "</p>";</script><style>p {}</style><!-- <p>no --><title>no</title>yes',
            ["yes"],
        ),
        (
            '<p title="a > b">one</div></span><p hidden>no</p><svg><text>no</text></svg>two',
            ["one", "two"],
        ),
        (
            "<p>a<b style='display: none'>no<br>no</b>b <button>Copy</button><a class=ad>never closed<p>c",
            ["ab", "c"],
        ),
        (
            '<p>a <i class="icon-share"/>b<pre>x <span class="hljs-comment"># kept</span></pre>',
            ["a b", "x # kept"],
        ),
        ("<!-->a<!--->b<!-- no --!>c", ["abc"]),
        (
            '<svg><title/></svg><script src="a.js"/><p>seen<script src=/js/>no</script>',
            ["seen"],
        ),
        (
            "<p>a <math><mi>x</mi><annotation>no</annotation></math> <x-term>b</x-term><o:p></o:p> c",
            ["a x b c"],
        ),
        ("<x-card><p>one</x-card><x-card>two</x-card>three", ["one", "two", "three"]),
        ("<p>seen<script>never closed<p>unseen", ["seen"]),
        (f"&#{'9' * 5000}; <p class='never closed", ["�"]),
    ],
)
def test_split_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


def test_block_features_include_word_count_and_link_density_of_neighbours():
    features = extract_block_features(
        split_blocks("<p><a href=/>a b</a><p>c d e <a href=/>f</a><p>g")
    )
    assert features[:, :6].tolist() == [
        [2, 1, 0, 0, 4, 0.25],
        [4, 0.25, 2, 1, 1, 0],
        [1, 0, 4, 0.25, 0, 0],
    ]


def test_accuracy_on_held_out_pages(tree):
    assert accuracy(tree, generate_example_pages(200, seed=1)) > 0.97


@pytest.mark.parametrize("layout", examples.LAYOUTS)
def test_accuracy_on_held_out_layout(spark, layout):
    training_pages = generate_example_pages(
        1500, layouts=[other for other in examples.LAYOUTS if other != layout]
    )
    tree = train_block_tree(
        make_df(spark, training_pages, "html string, main_text string")
    )
    # The flat layout has a lower threshold because it is the only one without container elements.
    assert accuracy(tree, generate_example_pages(200, seed=1, layouts=[layout])) > (
        0.8 if layout == "flat" else 0.95
    )


def test_trains_tree_on_custom_labels(spark):
    def make_page(index):
        return (
            f"<p><a href=/>link {index}</a></p><p>{random_prose(Random(index), 30)}</p>"
        )

    rows = [(make_page(index), f"link {index}") for index in range(10)] + [
        (None, "x"),
        ("<p>x", None),
    ]
    labelled_df = make_df(spark, rows, "html string, main_text string")
    assert extract(spark, [make_page(77)], train_block_tree(labelled_df)) == ["link 77"]
    with pytest.raises(ValueError, match="no text"):
        train_block_tree(labelled_df.limit(0))


def test_empty_malformed_and_very_long_pages(spark):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 5000
    malformed_pages = [
        "<div>" * 50_000,
        "<a " * 50_000,
        "<!--" * 50_000,
        "</p>" * 50_000,
    ]
    texts = extract(
        spark, [None, "", "<nav>menu</nav>", *malformed_pages, long_page, long_page]
    )
    assert texts == [""] * 7 + ["\n".join([FIRST] * 5000)] * 2


def test_column_name_collisions_and_empty_input(spark):
    pages_df = with_passthrough_columns(
        make_df(spark, [(None, ARTICLE_HTML)] * 2, "page_id bigint, html string"),
        "text",
    )
    assert_same_rows(
        extract_main_text(pages_df), [(None, ARTICLE_HTML, MAIN_TEXT, "odd.name")] * 2
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_from_every_sample_page(spark, sample_dir):
    def get_article_text(page):
        fragments = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = query_corpus(sample_dir, "SELECT page_id, url, html FROM pages")
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(page_main_text(spark, sample_dir), expected)
