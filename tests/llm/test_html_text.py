"""Tests for main text extraction from HTML with and without semantic markup. All pages are synthetic."""

import html
import re
import time
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from tests.support import TableFactory, collect_dict, collect_tuples
from waycairn.llm import queries
from waycairn.llm.corpus import read_table
from waycairn.llm.html_blocks import parse_page_blocks
from waycairn.llm.html_text import BlockThresholds, extract_main_text

PAGES_SCHEMA = "page_id long, url string, html string"
ENGLISH_PARAGRAPH = " ".join(
    ["The path to the top of the hill is steep and it runs by a wood."] * 4
)
GERMAN_PARAGRAPH = " ".join(
    ["Der Weg ist im Winter nicht frei und die Hütte auf dem Berg ist zu."] * 4
)
BORDERLINE_TEXT = (
    "This is one of the lines that are long enough to judge but not to be sure of."
)
NAV_LINKS_HTML = (
    '<div><a href="/a">Home</a> | <a href="/b">Walks in the hills</a></div>'
)
KEYWORDS = ", ".join(
    ["boots, tents, maps, poles, stoves, ropes, lamps, socks, jackets, flasks, gloves"]
    * 3
)
POLISH_PARAGRAPH = " ".join(
    ["Szlak prowadzi przez gęsty las, potem wzdłuż potoku aż pod szczyt góry."] * 4
)
RUSSIAN_PARAGRAPH = " ".join(
    ["Тропа ведёт через густой лес и выходит к озеру у подножия горы."] * 4
)

CASES = {
    **{
        f"a wrapper named {name} hides nothing, but the sidebar in it goes": (
            f'<div class="cookie-bar">{GERMAN_PARAGRAPH}</div><div class="{name}"><{tag}><p>{ENGLISH_PARAGRAPH}</p><p>End.</p></{tag}>'
            f'<div class="sidebar"><p>{BORDERLINE_TEXT}</p></div></div>',
            f"{ENGLISH_PARAGRAPH}\nEnd.",
        )
        for name, tag in (
            ("content-sidebar-wrap", "article"),
            ("layout sidebar-right", "article"),
            ("modal", "main"),
        )
    },
    "a teaser does not displace the prose": (
        f"<main><p>{ENGLISH_PARAGRAPH}</p><article>Read this too</article><p>{GERMAN_PARAGRAPH}</p></main>",
        f"{ENGLISH_PARAGRAPH}\n{GERMAN_PARAGRAPH}",
    ),
    "a form around named content": (
        f'<form>{NAV_LINKS_HTML}<div id="content"><p>{ENGLISH_PARAGRAPH}</p></div></form>',
        ENGLISH_PARAGRAPH,
    ),
    "a form around bare prose": (
        f"<form>{NAV_LINKS_HTML}<p>{ENGLISH_PARAGRAPH}</p></form>",
        ENGLISH_PARAGRAPH,
    ),
    "prose in languages without listed stop words": (
        f"{NAV_LINKS_HTML}<div><p>{POLISH_PARAGRAPH}</p><p>Koniec.</p></div>{NAV_LINKS_HTML}<p>{RUSSIAN_PARAGRAPH}</p>",
        f"{POLISH_PARAGRAPH}\nKoniec.\n{RUSSIAN_PARAGRAPH}",
    ),
    "a section named after its subject stays, and one named after its form goes": (
        f'<article><p>{ENGLISH_PARAGRAPH}<section id="related-work"><h2>Related work</h2><p>Little.</section>'
        f'<div class="related-posts">{BORDERLINE_TEXT}</div></article>',
        f"{ENGLISH_PARAGRAPH}\nRelated work\nLittle.",
    ),
    "a linked title and a sentence around a link": (
        f'<article><h1><a href="/a">Title</a></h1><p>{ENGLISH_PARAGRAPH}<p>See <a href="/b">the whole report</a>.</article>',
        f"Title\n{ENGLISH_PARAGRAPH}\nSee the whole report.",
    ),
    "the header of the main part": (
        f"<main><header><h1>Title</h1></header><p>{ENGLISH_PARAGRAPH}</main>",
        f"Title\n{ENGLISH_PARAGRAPH}",
    ),
    "comments under a name or a count": (
        f'<p>{ENGLISH_PARAGRAPH}</p><div id="disqus_thread">{GERMAN_PARAGRAPH}</div><div><h3>3 comments</h3><p>{GERMAN_PARAGRAPH}</div><p>{ENGLISH_PARAGRAPH}',
        f"{ENGLISH_PARAGRAPH}\n{ENGLISH_PARAGRAPH}",
    ),
    "an unmarked article starts at its title": (
        f"{NAV_LINKS_HTML}<div>{BORDERLINE_TEXT}</div><h1>Title</h1><p>Brief.</p>{NAV_LINKS_HTML}",
        "Title\nBrief.",
    ),
    "a padded reference": (f"<p>&#{'0' * 200}65;&#{'9' * 200};", "A\ufffd"),
    "marked furniture goes even if it reads like prose": (
        f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice">{ENGLISH_PARAGRAPH}</div><main>
        <article class="post tag-social"><header><h1>Title</h1></header><p>{ENGLISH_PARAGRAPH}<div class="ad-slot">Buy</div><p>End.
        <form><label>Mail</label></form><footer>Share</footer></article>
        <section id="comments"><article><p>{GERMAN_PARAGRAPH}</p></article></section></main><aside>{GERMAN_PARAGRAPH}</aside>""",
        f"Title\n{ENGLISH_PARAGRAPH}\nEnd.",
    ),
    "short blocks between good ones are kept, and between bad ones dropped": (
        f"{NAV_LINKS_HTML}<div>Sign in</div>{NAV_LINKS_HTML}<div><p>{ENGLISH_PARAGRAPH}</p></div><div>So.</div><div><p>{GERMAN_PARAGRAPH}</p></div>{NAV_LINKS_HTML}",
        f"{ENGLISH_PARAGRAPH}\nSo.\n{GERMAN_PARAGRAPH}",
    ),
    "at the edge only a heading, a sibling or a nearly good block follows its good neighbour": (
        f"{NAV_LINKS_HTML}<div>Hello</div><h1>Title</h1><div><p>{ENGLISH_PARAGRAPH}</p><p>End.</p></div><p>{BORDERLINE_TEXT}</p><p>Top</p>{NAV_LINKS_HTML}",
        f"Title\n{ENGLISH_PARAGRAPH}\nEnd.\n{BORDERLINE_TEXT}",
    ),
    "keywords, links, copyright and stranded prose are boilerplate": (
        f'<p>{ENGLISH_PARAGRAPH}</p><p>{KEYWORDS}</p><p>{BORDERLINE_TEXT}</p><p><a href="/x">{GERMAN_PARAGRAPH}</a></p><p>&copy; The site</p>',
        ENGLISH_PARAGRAPH,
    ),
    "an article keeps blocks without stop words but not its link lists": (
        f"<article><p>{KEYWORDS}</p>{NAV_LINKS_HTML}<p>More</p>{NAV_LINKS_HTML}<p>Yes</p></article><p>{ENGLISH_PARAGRAPH}</p>",
        f"{KEYWORDS}\nYes",
    ),
    "a few words without a stop word follow their good neighbours": (
        f"<p>{ENGLISH_PARAGRAPH}</p><p>{KEYWORDS[:79]}</p><p>{GERMAN_PARAGRAPH}</p>",
        f"{ENGLISH_PARAGRAPH}\n{KEYWORDS[:79]}\n{GERMAN_PARAGRAPH}",
    ),
    "a named container marks the article, and the heading above it belongs to it": (
        f'<p>{GERMAN_PARAGRAPH}</p><div id="content"><p>Posted</p><h1>Title</h1><div class="post_body"><p>Brief.</div></div>',
        "Title\nBrief.",
    ),
    "references, white space and inline markup": (
        "<article><p> a&amp;b&nbsp;\n <b>bo</b>ld &lt;i&gt; &#x1F642;<br>on 1 < 2<br> <br>next<li>x<li>y</article>",
        "a&b bold <i> 🙂 on 1 < 2\nnext\nx\ny",
    ),
    "scripts, styles, comments and hidden parts": (
        """<title>T</title><article><script>a="</p><p>x"</script><!-- <p>y --><style>p{}</style>
        <p title="a>b">seen<span hidden>no</span><span class=ad>no</span><p style="display: none">no""",
        "seen",
    ),
    "a page wrapped in a form": (
        "<form><p>Search</p><article><p>Text</p></article></form>",
        "Text",
    ),
    "a page that is cut off": (
        "<article><p>Half a <b>sentence <a hre",
        "Half a sentence",
    ),
    "plain text": ("Just words", "Just words"),
    "only boilerplate": (f"<nav>Menu</nav>{NAV_LINKS_HTML}", ""),
    "a very long page": (
        f"<article>{'<p>Line' * 30_000}</article>",
        "\n".join(["Line"] * 30_000),
    ),
    "an empty page": ("", ""),
    "no page": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = TableFactory(spark).of(
        PAGES_SCHEMA, [(1, name, page) for name, (page, _) in CASES.items()]
    )
    return collect_dict(extract_main_text(pages), "url", "text")


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == CASES[name][1]


def test_context_classification_matches_reference_for_all_block_orders(tables):
    texts = {
        "good": ENGLISH_PARAGRAPH,
        "nearly": BORDERLINE_TEXT,
        "short": "So.",
        "bad": KEYWORDS,
    }
    pages = [labels for labels in product(texts, repeat=5) if "good" in labels]

    def is_content(labels, i):
        directions = labels[i::-1], labels[i:]
        nearest_labels = (
            next((label for label in direction if label in ("good", "bad")), "bad")
            for direction in directions
        )
        return list(nearest_labels).count("good") >= (1 if labels[i] == "nearly" else 2)

    rows = [
        (page_id, "", "".join(f"<div><p>{texts[label]}</p></div>" for label in labels))
        for page_id, labels in enumerate(pages)
    ]
    expected = [
        "\n".join(
            texts[label] for i, label in enumerate(labels) if is_content(labels, i)
        )
        for labels in pages
    ]
    assert collect_dict(
        extract_main_text(tables.of(PAGES_SCHEMA, rows)), "page_id", "text"
    ) == dict(enumerate(expected))


def test_block_heuristics_extract_articles_without_semantic_markup(spark, data_dir):
    pages = read_table(spark, data_dir, "pages")
    generic_html = regexp_replace(
        "html", r"<(/?)(?:article|main|nav|footer|header|aside|div)\b[^>]*>", "<$1div>"
    )
    generic_pages = pages.withColumn("html", generic_html)
    permissive_thresholds = BlockThresholds(
        short_length=0, long_length=0, high_stop_density=0, max_link_density=1
    )

    expected = set(collect_tuples(extract_main_text(pages)))
    assert len(
        expected & set(collect_tuples(extract_main_text(generic_pages)))
    ) >= 0.99 * len(expected)
    assert not expected & set(
        collect_tuples(extract_main_text(generic_pages, permissive_thresholds))
    )


def test_handles_edge_case_rows_and_empty_input(tables):
    rows = [(None, None, "<p>a", "clash", "clash")] * 2
    assert (
        collect_tuples(
            extract_main_text(
                tables.of(f"{PAGES_SCHEMA}, text string, blocks string", rows)
            )
        )
        == [(None, None, "a")] * 2
    )
    assert collect_tuples(extract_main_text(tables.of(PAGES_SCHEMA, []))) == []


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'&#!- a9",
                "<p",
                "</p>",
                "<a ",
                "<br>",
                "<script",
                "<!--",
                "<![",
                "<svg>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_nonempty_whitespace_normalized_blocks(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text, *_ in parse_page_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "part",
    ["<div>", "</div>", "<a ", '<a b="', "<!--", "<b>x", "&#1", "9", "<script>", "< "],
)
def test_parses_malformed_markup_in_linear_time(part):
    start_time = time.process_time()
    parse_page_blocks("&#" + part * 100_000)
    assert time.process_time() - start_time < 5


def test_query_returns_full_article_text(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = collect_dict(read_table(spark, data_dir, "pages"), "page_id", "html")
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages.items()
    ]
    assert (
        collect_tuples(
            queries.extract_page_texts(spark, data_dir), "page_id", "text", "n_chars"
        )
        == expected
    )
