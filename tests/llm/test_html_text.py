"""Tests for main-text extraction from HTML. All sites and pages are synthetic."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from html import unescape
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMN_NAMES, generate_text
from tests.support import assert_rows, read_records, rows
from treering.llm.corpus import PAGES_SCHEMA
from treering.llm.html_blocks import parse_blocks
from treering.llm.html_text import TemplateSettings, extract_main_text, host
from treering.llm.queries import page_texts

# Maps a page's HTML to the pipe-separated blocks expected after markup-only boilerplate removal.
SINGLE_PAGE_CASES = {
    "<P>a &amp;amp; b&nbsp;&#x1F600;\n\t<B>c</b>d<br>e<p>1 < 2 &lt;p&gt;": "a &amp; b 😀 cd e|1 < 2 <p>",
    "\ufeff<!DOCTYPE html><title>t</title><style>p{}</style><script>s='</p><p>x'</script>a<!-- <p>b -->c": "ac",
    "<div title='a > b' data-x=\"it's\">a<ul><li>b<li>c</ul>d</div></span></div>e<hr>f": "a|b|c|d|e|f",
    "<table><tr><td>a<td><p>b<tr><th>c</table>": "a|b|c",
    "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form><label>f</label></form><footer>f</footer>": "a",
    "<div class='x cookieNotice'>c</div><div id=side role=complementary>s</div><div class='shadow lead'>a</div>": "a",
    "<p>a<span hidden>h</span><button>b</button><svg><text>t</text></svg><svg/>b<p style='display: none'>d</p>": "ab",
    "<div><a href=/>Home</a> | <a href=/b>About</a></div><p>See <a href=/c>this</a> one": "See this one",
    "<div>teaser</div><article><header><h1>t</h1></header>a<article>reply</article><footer>f</footer></article>": "t|a",
    "<main><h1>t</h1><p>by<article><a href=/>a</a></article><div id=comments><article>c</article></div></main>": "t|a",
    "<aside><article>teaser</article></aside><main>a</main>b": "a",
    "<body class=sidebar><form><div class='has-sidebar tag-cookies'><h1>t</h1><p>all of it</div></form>": "t|all of it",
    "<article><p>cut off <a href='x": "cut off",
    f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
}


def pages(spark, records: list[tuple]):
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "page", "site", "text", "read", "template", "kept"],
        F.lit("extra"),
    )
    return spark.createDataFrame(records, PAGES_SCHEMA).withColumns(extra_columns)


def texts(spark, records: list[tuple], **overrides) -> dict[int, str]:
    return dict(
        rows(
            extract_main_text(
                pages(spark, records), TemplateSettings(**overrides)
            ).select("page_id", "text")
        )
    )


@pytest.mark.parametrize("number", range(len(SINGLE_PAGE_CASES)))
def test_parses_content_blocks_from_single_page(number):
    html, expected = list(SINGLE_PAGE_CASES.items())[number]
    assert (
        "|".join(block.text for block in parse_blocks(html) if not block.furniture)
        == expected
    )


_HTML_FRAGMENTS = [
    *"<>/ a&;='\"!-",
    "<p>",
    "</p>",
    "<li>",
    "<div",
    "</div>",
    "<!--",
    "<script>",
    "<article>",
    "</html>",
    "<td>",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_input_yields_normalized_non_empty_blocks(html):
    assert all(
        block.text == " ".join(block.text.split()) != "" and block.element.digest
        for block in parse_blocks(html)
    )


@pytest.mark.parametrize(
    "filler",
    ["<div>a", "<b></i>", "<", "<a b='", "<!--", "<script ", "&", "<p><b>", "<a ="],
)
def test_parsing_takes_linear_time(filler):
    start_time = time.process_time()
    parse_blocks(filler * 100_000)
    assert time.process_time() - start_time < 5


def test_removes_exactly_the_template_subtrees_without_markup_hints(spark):
    rng, records = random.Random(5), []
    for page_id in range(150):
        boxes = [
            f"<div>Box {box}<div><p>Inner {box}</p></div></div>"
            for box in range(10)
            if rng.random() < box / 9
        ]
        article = f"<div>Lead<p>{generate_text(page_id, 12)}</p><p>Thanks for reading</p>Tail</div>"
        site = min(page_id % 40, rng.randrange(40))
        records.append(
            (
                page_id,
                f"https://s{site}.example/{page_id}",
                f"<div>{article}{''.join(boxes)}</div>",
            )
        )

    def build_subtree_key(element) -> tuple:
        return (
            element.tag,
            element.text,
            tuple((build_subtree_key(child), child.tail) for child in element),
        )

    trees = [
        (page_id, url.split("/")[2], ElementTree.fromstring(html))
        for page_id, url, html in records
    ]
    page_counts = Counter(site for _, site, _ in trees)
    subtree_counts = Counter(
        (site, key)
        for _, site, tree in trees
        for key in set(map(build_subtree_key, tree.iter()))
    )

    def extract_content(site: str, element) -> list[str]:
        if subtree_counts[site, build_subtree_key(element)] >= max(
            3, page_counts[site] / 2
        ):
            return []
        return [
            element.text,
            *(
                text
                for child in element
                for text in (*extract_content(site, child), child.tail)
            ),
        ]

    expected = {
        page_id: "\n\n".join(filter(None, extract_content(site, tree)))
        for page_id, site, tree in trees
    }
    assert texts(spark, records) == expected
    assert {"Box 9" in text for text in expected.values()} == {True, False}


def test_removes_article_blocks_only_when_on_nearly_all_site_pages(spark):
    def make_page(page_id: int) -> tuple:
        quote = "<p>A much quoted passage.</p>" * (page_id % 2)
        body = f"<div>Advert {page_id % 7}</div><article><p>Story {page_id}</p>{quote}<p>Subscribe!</p></article>"
        return page_id, f"http://news.example/{page_id}", body

    articles = {
        n: f"Story {n}" + "\n\nA much quoted passage." * (n % 2) for n in range(20)
    }
    assert texts(spark, list(map(make_page, range(20)))) == articles
    # The last advert appears on just two pages, so only the markup rules can identify it as boilerplate.
    articles_with_advert = {n: f"Advert 6\n\n{articles[n]}" for n in (6, 13)}
    assert (
        texts(spark, list(map(make_page, range(20))), markup_rules=False)
        == articles | articles_with_advert
    )


def test_preserves_articles_for_duplicates_and_edge_case_rows(spark):
    paragraphs = [generate_text(seed, 50) for seed in range(3000)]
    cases = [
        (
            n,
            f"http://mirror.example/{n}",
            f"<div class=ad>{n}</div><p>One story",
            "One story",
        )
        for n in range(30)
    ]
    cases += [(n, None, f"<p>No site<p>{n}", f"No site\n\n{n}") for n in range(30, 40)]
    cases += [
        (None, "", None, ""),
        (None, "?", "", ""),
        (50, "http://a/", "<nav>x", ""),
        (50, "http://a/", "y", "y"),
    ]
    cases += [(51, "http://a/", "<p>".join(paragraphs), "\n\n".join(paragraphs))] * 4
    result = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_rows(
        result.select("page_id", "url", "text"),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )
    assert texts(spark, []) == {}


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTPS://me:pw@News.Example.:8080/a@b?c#d": "news.example",
        "//a.b?x": "a.b",
        "a.b/c": "a.b",
    }
    expected_hosts |= {"http://[::1]:80/": "[::1]", "/path": None, "": None}
    assert (
        dict(
            rows(
                spark.createDataFrame(
                    [(url,) for url in expected_hosts], "url string"
                ).select("url", host())
            )
        )
        == expected_hosts
    )


def test_page_texts_extracts_articles_from_sample_pages(spark, lake):
    def extract_article(html: str | None) -> str:
        article_html = "".join(re.findall("(?s)<article>(.*)</article>", html or ""))
        blocks = [
            " ".join(unescape(re.sub("<[^>]*>", "", fragment)).split())
            for fragment in re.split("<p>", article_html)
        ]
        return "\n\n".join(filter(None, blocks))

    records = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_records(lake, "pages")
    ]
    result = page_texts(spark, lake).select("page_id", "url", "text", "n_chars")
    assert_rows(result, [(*record, len(record[2])) for record in records])
