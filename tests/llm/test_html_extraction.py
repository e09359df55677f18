from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, generate_text, add_decoy_columns
from tests.support import read_table, collect_sorted_tuples
from tillroll.llm import queries
from tillroll.llm.html_extraction import extract_main_text, learn_content_paths
from tillroll.llm.markup import Page

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_page_text(source: str) -> str:
    page = Page(source)
    return page.text_at(page.best_paths()[1])


@pytest.mark.parametrize(
    "source, expected",
    [
        ("plain text", "plain text"),
        (
            "<p>a &amp;lt; b&nbsp;&#x41;&#10;c\n\td<p>un<b>bro</b>ken",
            "a &lt; b A c d\nunbroken",
        ),
        (
            "<p>one<br>two<p>three<ul><li>four<li>five</ul>",
            "one\ntwo\nthree\nfour\nfive",
        ),
        (
            "<script>var s = '</p><p>no'</script><!-- <p>no --><p title='a>b'>1 < 2</p>",
            "1 < 2",
        ),
        ("<b><p>one</b> two</p>", "one two"),
        ("<nav>Home</nav><footer>All of it is furniture</footer>", ""),
        (
            "<div>a<span hidden>no</span><span style='display: none'>no</span>b</div>",
            "ab",
        ),
        (
            "<h2 id=related-work>H</h2><pre>x <i class=comment># why</i></pre>",
            "H\nx # why",
        ),
        (
            "<div class=commentary>yes<ol class=commentlist><li>no</ol><p id=topnav>no</div>",
            "yes",
        ),
        ("<div>before<aside>no</aside>after</div>", "before\nafter"),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>one<p>two</div></form>",
            "T\none\ntwo",
        ),
        (
            "<table><tr><td><a href=a>a</a><a href=b>b</a><a href=c>c</a><td>cell</table>",
            "cell",
        ),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<p>cut off <a href='", "cut off"),
    ],
)
def test_extracts_text_from_markup(source, expected):
    assert extract_page_text(source) == expected


def test_removes_boilerplate_around_and_inside_article():
    source = """<html><head><title>Site</title><style>p {}</style></head><body>
        <div id="siteHeader"><h1>Site</h1></div><div role="dialog">We use cookies.</div>
        <div class="wrap"><article class="post tag-ads"><h1>Title</h1>
          <div><div><p>First, with <a href="/x">a link</a>.</p></div></div>
          <div class="ad-slot-3">Buy now</div><form><label>Mail</label><input>Join</form>
          <ul><li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a></ul>
          <p><a href="/y">A paragraph that is a link</a></p><blockquote>Quoted</blockquote>
          <section class="comments"><article><p>A reader wrote much more than the author did, at
          length and in earnest.</p></article></section>
        </article><div class="sidebar"><p>About us</p></div></div></body></html>"""
    assert (
        extract_page_text(source)
        == "Title\nFirst, with a link.\nA paragraph that is a link\nQuoted"
    )


@pytest.mark.parametrize(
    "first, second, belong_together",
    [
        ('div class="text"', 'div class="text"', True),
        ("section", 'section id="more"', True),
        ('div class="col-8"', 'div class="col-4"', False),
        ('div class="x7k2"', 'div class="q1z9"', False),
        ("div", "div", False),
        ("article", "article", False),
    ],
)
def test_merges_content_sections_but_not_layout_columns(first, second, belong_together):
    tag = first.split()[0]
    source = f"<{first}><p>The longer text</p></{tag}><{second}><p>More</p></{tag}>"
    assert extract_page_text(source) == "The longer text" + "\nMore" * belong_together


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert extract_page_text("<div><b>" * 20_000 + "deep") == "deep"
    assert extract_page_text("<article>" + "<p>line" * 50_000).count("line") == 50_000


@given(
    st.lists(
        st.sampled_from(
            "< > / = ' \" &# p a li td nav div <!-- <script> class x".split()
        )
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    assert "  " not in extract_page_text("".join(fragments)) + "." + extract_page_text(
        " ".join(fragments)
    )


def test_host_consensus_overrides_page_heuristic(spark):
    rng = random.Random(1)
    articles = [generate_text(rng, 3 if n == 0 else 80) for n in range(6)]
    teasers = generate_text(rng, 30)

    def build_html(index: int) -> str:
        return (
            f'<div class="col b{index}"><div class="story story-{index}"><p>{articles[index]}'
            f'</div></div><div class="col2x"><p>{teasers}</div>'
        )

    rows = [(n, f"http://A.org/{n}", build_html(n)) for n in range(6)]
    rows += [(10 + n, f"http://a.org/copy/{n}", build_html(0)) for n in range(20)]
    rows += [
        (40, "http://a.org/other", "<main><p>Its own layout"),
        (41, "http://b.org/", build_html(0)),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)

    assert collect_sorted_tuples(learn_content_paths(pages_df)) == [
        ("a.org", ["body>div.b#.col>div.story.story-#"])
    ]
    actual = collect_by_id(extract_main_text(pages_df))
    assert [actual[n].text for n in range(6)] == articles
    assert (actual[10].text, actual[10].by_consensus) == (articles[0], True)
    assert (actual[40].text, actual[40].by_consensus) == ("Its own layout", False)
    assert (actual[41].text, actual[41].by_consensus) == (teasers, False)


def test_stable_numbers_in_class_names_distinguish_layout_columns(spark):
    articles = [generate_text(random.Random(n), 80 if n else 3) for n in range(4)]
    layout = '<div class="col-8"><p>{}</div><div class="col-4"><p>' + "Teaser " * 20
    rows = [
        (n, "http://a.org/", layout.format(article))
        for n, article in enumerate(articles)
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert collect_sorted_tuples(result_df, "page_id", "text") == list(
        enumerate(articles)
    )


def test_learns_consensus_for_each_host_template(spark):
    rng = random.Random(2)
    layout = '<div class="{}"><p>{}</div><div class="more"><p>' + "Teaser " * 30
    host_templates = [("a.org", f"story-{name}") for name in "abcdefghijkl"] + [
        ("b.org", "story-a")
    ]
    rows = [(-1, "http://a.org/", "<main><p>Its own")]
    expected = [(-1, "Its own", False)]
    for host, template in host_templates:
        for num_words in (3, 80, 80):
            article = generate_text(rng, num_words)
            expected.append((len(rows), article, True))
            rows.append(
                (len(rows), f"http://{host}/", layout.format(template, article))
            )
    result_df = extract_main_text(spark.createDataFrame(rows * 2, PAGES_SCHEMA))
    assert collect_sorted_tuples(
        result_df, "page_id", "text", "by_consensus"
    ) == sorted(expected * 2)


def test_handles_edge_case_rows(spark):
    tied_articles_html = "<article class=a>one</article><article class=b>two</article>"
    rows = [
        (1, "http://a.org/", None),
        (2, None, "<p>🙂 x"),
        (None, "", ""),
        (3, "x", tied_articles_html),
    ] * 2
    pages_df = add_decoy_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "text", "host", "paths", "n_chars"
    )
    expected = [(None, "", "", 0), (1, "http://a.org/", "", 0), (2, None, "🙂 x", 3)]
    expected.append((3, "x", "one", 3))
    actual = collect_sorted_tuples(
        extract_main_text(pages_df), "page_id", "url", "text", "n_chars"
    )
    assert actual == [row for row in expected for _ in "12"]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_data(spark, sample_dir):
    actual = collect_by_id(queries.page_texts(spark, sample_dir))
    for page in read_table(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert actual[page["page_id"]].text == "\n".join(filter(None, blocks))
