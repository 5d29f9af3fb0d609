"""Test that HTML extraction recovers the full article text from templated pages. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.llm import queries
from fleetlake.llm.corpus import SCHEMAS
from fleetlake.llm.html_extraction import extract_main_text
from fleetlake.llm.html_tree import Page, extract_text
from tests.llm.support import prose, table, words
from tests.support import assert_rows_equal, read_rows

LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About", "Contact")
)
TEMPLATES = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><header><h1>TITLE</h1></header>
        <div class="entry-content">BODY<div class="share-buttons">OTHER</div></div><footer>OTHER</footer></article>
        <section id="comments"><article><p>OTHER</p></article></section></main><aside><p>OTHER</p></aside>""",
    "named": f"""<div id="cookieNotice">OTHER</div><div class="wrap has-sidebar"><ul>{LINKS}</ul>
        <div class="post post-SERIAL"><h1>TITLE</h1><div class="post-body">BODY</div>
        <div class="ad-slot">OTHER</div></div>
        <div class="sidebar"><p>OTHER</p></div><div class="comment-list"><p>OTHER</p><p>OTHER</p></div></div>""",
    "tabular": f"""<FORM action=/><TABLE><TR><TD><UL>{LINKS}</UL><TD CLASS=story><H1>TITLE</H1>BODY
        <TR><TD class=footer>OTHER</TABLE></FORM>""",
    "unmarked": """<div class="k1"><div class="k2"><h2>TITLE</h2>BODY</div><div class="k3"><p>OTHER</p></div></div>""",
}


def extract_single_page_text(markup: str) -> str:
    page = Page(markup)
    return extract_text(page.containers_at(page.best_container().path))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("", ""),
        ("just   text", "just text"),
        ("<nav>Menu</nav><div class=ad>Buy</div><footer>Imprint</footer>", ""),
        (
            "<p>a &amp;lt; b &#233;&#xE9; &copy 1 < 2&nbsp;3<p>&nbsp;<p>x&#10;&#9;y",
            "a &lt; b éé © 1 < 2\xa03\n\nx y",
        ),
        (
            "<p>un<b>bro</b>ken<br>line<br> <br>next<hr>last",
            "unbroken line\n\nnext\n\nlast",
        ),
        (
            "<title>T</title><script>a = '</p><p>no'</script><p title='a > b'>yes<!-- <p>no --><style>p{}",
            "yes",
        ),
        (
            "<article><p><b>one<p>two</b> three</span><ul><li>a<li>a</ul>tail",
            "one\n\ntwo three\n\na\n\na\n\ntail",
        ),
        (
            "<article>before<aside>no</aside>after<span hidden>no</span><form>no</form></article>",
            "before\n\nafter",
        ),
        (
            "<article><p><a href=x>all of it a link</a></p></article>",
            "all of it a link",
        ),
        (
            "<article><section id=related-work><pre><i class=comment># kept</i></pre></section>",
            "# kept",
        ),
        (
            "<div class=with-ads><div class='menu-open'><main><p>kept</p></main></div></div>",
            "kept",
        ),
        (
            "<div class=part>one</div><div class=promo>no</div><div class=part>a longer second</div>",
            "one\n\na longer second",
        ),
        ("<p>cut <a href='x", "cut"),
    ],
)
def test_extraction_matches_known_examples(markup, expected):
    assert extract_single_page_text(markup) == expected


@pytest.mark.parametrize(
    "template",
    [
        "<main><header>HEAD</header>BODY</main>",
        "<main><header class=site-header><h1>Site</h1></header><header>Welcome</header>HEAD BODY</main>",
        "<div class=post><header class=entry-header>HEAD</header><div class=entry-content>BODY</div></div>",
        "<article class='post comments-open'>HEAD BODY</article><div>Imprint</div>",
        "<div class='wrapper header-fixed'><nav>Home</nav><div class='content ad-free'>HEAD BODY</div></div>",
        "<nav><a href=/>Home</a><div class=story>HEAD BODY</div>",
        "<div class=ad>Buy<article>HEAD BODY</article>",
        "<div class=promo-card><h1>Offer</h1>OTHER</div><div>HEAD BODY</div>",
        "<aside><div class=promo-card><h1>Offer</h1>OTHER</div></aside><div><h2>Head</h2>BODY</div>",
        "<div><h2>Head</h2>BODY</div><div hidden><h1>Offer</h1>OTHER",
        "<article>HEAD BODY<section> <h3>3  Comments</h3>OTHER</section><div><h3>Leave a reply</h3>OTHER</div>",
        "<article>HEAD BODY<div id=disqus_thread>OTHER</div><ol class=commentlist><li>OTHER</ol></article>",
        "<article>HEAD BODY<div id=reader-comments>OTHER</div><div itemprop=comment>OTHER</div></article>",
        "<article>HEAD <ins class=adsbygoogle>Buy</ins>BODY</article><article><p>Nice</p></article>",
        "<article>HEAD BODY<section><article>OTHER<article>OTHER</article></article></section></article>",
        "<article>HEAD<article>BODY</article></article>",
    ],
)
def test_extracts_article_without_comments_from_misleading_markup(template):
    fields = {
        "HEAD": "<h1>Head</h1>",
        "BODY": "<p>The story begins.</p><p>It ends.</p>",
        "OTHER": "<p>Not this. " * 20,
    }
    assert extract_single_page_text(
        re.sub("|".join(fields), lambda match: fields[match[0]], template)
    ) == ("Head\n\nThe story begins.\n\nIt ends.")


def test_keeps_article_section_titled_comments():
    assert (
        extract_single_page_text(
            "<article><h1>C</h1><section><h2>Comments</h2><p>Use //.</section>"
        )
        == "C\n\nComments\n\nUse //."
    )


def test_parses_pathological_pages_in_linear_time():
    assert extract_single_page_text("<article>" * 50_000 + "nested") == "nested"
    assert (
        extract_single_page_text("<nav>" * 50_000 + "<h1>never closed")
        == "never closed"
    )
    assert extract_single_page_text("<div>" * 50_000 + "deep") == "deep"
    assert (
        extract_single_page_text("<i><p>" + "<b>" * 50_000 + "open" + "</i>" * 50_000)
        == "open"
    )
    assert (
        extract_single_page_text("<p>&#" + "9" * 5000 + ";" + "<a x='" * 50_000) == "�"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <br> <nav> </nav> <main> < & w".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_single_page_text(" ".join(fragments))
    assert not text or all(
        block and block == " ".join(words(block)) for block in text.split("\n\n")
    )


def test_extracts_long_and_short_articles_from_every_template(spark, join_strategy):
    rng, pages, expected = random.Random(0), [], []
    for host, template in TEMPLATES.items():
        for post_id in range(100, 130):
            lengths = [1] if post_id % 5 == 0 else rng.choices(range(40, 90), k=4)
            title, *body = (
                " ".join(prose(rng, length)) + " <&>" for length in [2, *lengths]
            )
            fields = {
                "TITLE": html.escape(title),
                "BODY": "".join(f"<p>{html.escape(block)}\n</p>" for block in body),
            }
            fields |= {"OTHER": " ".join(prose(rng, 40)), "SERIAL": str(post_id)}
            markup = re.sub("|".join(fields), lambda match: fields[match[0]], template)
            pages.append((len(pages), f"https://{host}.example.org/{post_id}", markup))
            expected.append(
                (*pages[-1][:2], text := "\n\n".join([title, *body]), len(text), True)
            )
    assert any(
        extract_single_page_text(page[2]) != row[2]
        for page, row in zip(pages, expected, strict=True)
    )
    assert_rows_equal(
        extract_main_text(table(spark, pages, SCHEMAS["pages"])).drop("path"), expected
    )


def test_handles_missing_hosts_template_mismatches_and_tied_votes(spark):
    def build_page(first, second):
        return (
            f"<div class=b><h1>{first}</h1></div><div class=a><h1>{second}</h1></div>"
        )

    url = "http://example.org/"
    long_text = "word " * 10**6
    markups = (
        [build_page("long text", "x")] * 2
        + [build_page("y", "long text")] * 2
        + [f"<article>{long_text}😀", None]
    )
    pages = [
        *((page_id, url, markup) for page_id, markup in enumerate(markups)),
        (6, None, markups[0]),
        (7, "::", markups[0]),
    ]
    conflicting_columns = dict.fromkeys(
        ["host", "path", "paths", "text", "votes"], F.lit("x")
    )
    actual = extract_main_text(
        table(spark, pages, SCHEMAS["pages"]).withColumns(conflicting_columns)
    )
    texts = [
        "x",
        "x",
        "long text",
        "long text",
        f"{long_text}😀",
        "",
        "long text",
        "long text",
    ]
    expected = [
        (page_id, text, len(text), page_id < 4) for page_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        actual.select("page_id", "text", "n_chars", "by_consensus"), expected
    )


def test_extracts_article_element_blocks_from_sample_pages(spark, sample):
    def extract_blocks(markup):
        inner_html = re.sub(
            "<b>|<br>", " ", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return filter(
            None,
            (
                " ".join(words(html.unescape(block)))
                for block in re.split("</?(?:p|h1)>", inner_html)
            ),
        )

    expected = [
        (row["page_id"], "\n\n".join(extract_blocks(row["html"])))
        for row in read_rows(sample, "pages")
    ]
    assert_rows_equal(
        queries.main_texts(spark, sample).select("page_id", "text"), expected
    )
