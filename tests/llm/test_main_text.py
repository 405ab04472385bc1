"""Test HTML leaf blocks, the CRF and text extraction on held-out layouts. Pages are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.literals import create_literal_df
from loadloom.llm import main_text, queries
from loadloom.llm.crf import Crf
from loadloom.llm.html_blocks import leaf_blocks
from loadloom.sources.datasets import read_dataset
from tests.llm.samples import read_fixture_rows, generate_words
from tests.support import to_multiset, get_fixture_dir

ARTICLE_TEXT = "A sentence that is long enough to be a paragraph of a story, and then goes on for a while."
MARKUP_FRAGMENTS = '< > </ <! <![ <!-- &# &#x ; 9 p li a script hidden = " \0'.split()
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About</a></ul>'
HELD_OUT_LAYOUTS = {
    f"""<header><h1>Site</h1></header><div class="cookie-notice"><p>{ARTICLE_TEXT}</p></div>
    <main><article><header><h1>Title</h1></header><p>{ARTICLE_TEXT}<aside><p>Also read.</p></aside>
    <h2>Part</h2><ul><li>One<li><a href="x">Two</a></ul><table><tr><td>Cell</table>
    <form><label>Mail</label></form><section id="comments"><article><p>Reader.</article></section>
    </article><p>More from us.</p></main>""": f"Title\n{ARTICLE_TEXT}\nPart\nOne\nTwo\nCell",
    f"""<body class="sidebar"><div class="page with-sidebar"><div id="sideBar"><p>{ARTICLE_TEXT}</div>
    <div class="post-content"><p>A &amp; B&#233;<br>c</p><p hidden>No.</p></div>""": "A & Bé c",
    f"""<div>{MENU_HTML}</div><div><h1>Title</h1><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div>
    <div><div><p>A reader writes this.</div></div><div>© Site</div>""": f"Title\n{ARTICLE_TEXT}\n{ARTICLE_TEXT}",
    f"<form><nav>{MENU_HTML}</nav><main><p>{ARTICLE_TEXT}</main></form>": ARTICLE_TEXT,
    f"<form><nav>{MENU_HTML}</nav><article><h1>Title</h1><p>{ARTICLE_TEXT}</article></form>": f"Title\n{ARTICLE_TEXT}",
    f"""<div class="sidebar-layout"><article><h1>Title</h1><p>{ARTICLE_TEXT}<div class="ad">Buy.</div>
    </article><aside><article><h1>Next</h1></article></aside></div>""": f"Title\n{ARTICLE_TEXT}",
    f"<div><p>{ARTICLE_TEXT}</div><aside><article><h1>Next</h1><p>A teaser.</article></aside>": ARTICLE_TEXT,
    f"<nav>{MENU_HTML}</nav>": "",
    "<article>"
    + "<div>" * 50_000
    + "<p>deep.</p>" * 5_000: "\n".join(["deep."] * 5_000),
    "<article><p>Kept &amp" + "<a " * 50_000: "Kept &",
    "": "",
    None: "",
}


def test_leaf_blocks_contain_only_visible_text():
    page = """<title>No</title><script>x = "</p>"</script><!-- no --><p>a<b>b\n c</b>&lt;d&gt;
              <a>link</a><p style="display: none">no<div>e<svg><text>no</text></svg>f</i></div>g"""
    assert [block.text for block in leaf_blocks(page)] == ["ab c<d> link", "ef", "g"]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    for page in ("".join(fragments), " ".join(fragments), "&#" + "9" * 5_000):
        assert all(block.text for block in leaf_blocks(page))


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(7)
    for _ in range(50):
        scores, transitions = rng.normal(size=6), rng.normal(size=(2, 2))
        best_labels = max(
            product((0, 1), repeat=6),
            key=lambda labels: scores @ labels
            + transitions[labels[:-1], labels[1:]].sum(),
        )
        model = Crf(dict(zip("abcdef", scores.tolist())), transitions.tolist())
        assert tuple(model.decode(list("abcdef"))) == best_labels


def test_crf_learns_label_transitions():
    examples = [(list("y??"), [True] * 3), (list("n???"), [False] * 4)] * 10
    model = Crf({}).fit(examples, penalty=0.1)
    assert (
        model.decode(list("y???")) == [True] * 4
        and model.decode(list("n??")) == [False] * 3
    )


def test_model_generalizes_to_held_out_layouts(spark):
    model = main_text.train(read_dataset(spark, get_fixture_dir("sf0.01"), "pages"))
    rows = [(page, "mine") for page in HELD_OUT_LAYOUTS] * 2
    pages_df = create_literal_df(spark, rows, "html STRING, text STRING")
    result_rows = main_text.with_main_text(pages_df, model).collect()
    assert [row.text for row in result_rows] == [*HELD_OUT_LAYOUTS.values()] * 2


def test_training_on_labeled_pages_overrides_prior(spark):
    rng = random.Random(8)

    def generate_labeled_page():
        lines = [
            " ".join(generate_words(rng, rng.randrange(2, 40))) + "." for _ in range(7)
        ]
        quotes = "".join(f"<blockquote>{line}</blockquote>" for line in lines[2:5])
        return f"<p>{lines[0]}<p>{lines[1]}{quotes}<p>{lines[5]}", "\n".join(lines[2:5])

    train_df, held_out_df = (
        create_literal_df(
            spark,
            [generate_labeled_page() for _ in range(40)],
            "html STRING, wanted STRING",
        )
        for _ in "ab"
    )
    result_df = main_text.with_main_text(
        held_out_df, main_text.train(train_df, "wanted")
    )
    assert result_df.where("text <> wanted").collect() == []


def test_learns_article_at_end_of_long_page(spark):
    page = (
        f"<p>{ARTICLE_TEXT}</p>" * 320
        + "<blockquote>Quoted.</blockquote>" * 20
        + f"<p>{ARTICLE_TEXT}</p>"
    )
    rows = [(f"{page}<p>Page {n}.", "\n".join(["Quoted."] * 20)) for n in range(5)]
    pages_df = create_literal_df(spark, rows, "html STRING, wanted STRING")
    result_df = main_text.with_main_text(pages_df, main_text.train(pages_df, "wanted"))
    assert [row.text for row in result_df.collect()] == [
        expected for _, expected in rows
    ]


def test_empty_input_returns_prior_model(spark):
    pages_df = create_literal_df(spark, [], "html STRING")
    assert main_text.train(pages_df) == main_text.PRIOR_MODEL
    assert main_text.with_main_text(pages_df, main_text.PRIOR_MODEL).collect() == []


def test_page_articles_query_matches_reference(spark):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", b)).split()) for b in blocks
        )
        return "\n".join(filter(None, texts))

    assert to_multiset(
        queries.page_articles(spark, get_fixture_dir("sf0.1"))
    ) == to_multiset(
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in read_fixture_rows(
            "pages", "page_id", "url", "html", scale="sf0.1"
        )
    )
