"""Test main text extraction on synthetic layouts of a known article and on the sample pages."""

import html
import re
from random import Random

import pyarrow.parquet as pq
import pytest

from slottrace.llm import queries
from slottrace.llm.main_text import extract_main_text, main_text
from tests.llm.random_pages import STYLES, generate_page
from tests.llm.support import generate_text

random = Random(0)
TITLE = "A title"
FIRST = generate_text(random, 90)
SECOND = generate_text(random, 70)
BODY = (
    f"<p class=lead>{FIRST}</p><h2>Part two</h2><ul><li>one<li>two</ul>"
    f"<blockquote><p>Fish &amp; <a href=/c>chips</a>,\n  caf&#233;.</blockquote><P>{SECOND}<p>End."
)
ARTICLE = "\n".join(
    [TITLE, FIRST, "Part two", "one", "two", "Fish & chips, café.", SECOND, "End."]
)
LINKS = "".join(f"<li><a href=/{i}>{generate_text(random, 8)}</a>" for i in range(30))
COMMENTS = "".join(
    f"<div class=c{i}><b>Ann</b><p>{generate_text(random, 25)}</p></div>"
    for i in range(20)
)
BLURB = generate_text(random, 14)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>"
    f"<header><h1>{TITLE}</h1><p>By Ann</header>{BODY}"
    f"<div class=ad-slot>{BLURB}</div><footer>{BLURB}</footer>"
    f"</article><section id=comments>{COMMENTS}</section></main><aside><p>{FIRST}</aside>",
    "named": f"<body class=sidebar><div id=cookieNotice>{BLURB}</div>"
    "<div class='wrap right-sidebar'>"
    f"<div class='post tag-social'><h1>{TITLE}</h1><div class=entry>{BODY}</div></div>"
    f"<div class=sidebar><p>{SECOND * 3}</div></div><div class=comment-list>{BLURB}</div>",
    "opaque": f"<div class=a><ul>{LINKS}</ul></div><div class=b><div class=c><h1>{TITLE}</h1>{BODY}"
    f"</div><div class=d><p>{BLURB}</div><div class=e>{COMMENTS}</div></div>"
    f"<div class=f>{BLURB}</div>",
    "own header": "<div id=header><h1>Site</h1></div><div class=post><div class=entry-header>"
    f"<h1>{TITLE}</h1><p>By Ann</div><div class=entry>{BODY}</div></div>",
    "in a form": f"<form><div><h1>{TITLE}</h1>{BODY}</div><select><option>{BLURB}</select></form>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><p>{BLURB}<td><h1>{TITLE}</h1>{BODY}"
    f"<tr><td>{BLURB}</table>",
    "bare divs": f"<div><p>{BLURB}</p></div><div><h1>{TITLE}</h1>{BODY}</div><div><p>{BLURB}</div>",
    "flat": f"<title>{BLURB}</title><script>'<p>{BLURB}</p>'</script>"
    f"<div>{BLURB}</div><h1>{TITLE}</h1>"
    f"<!-- <p>{BLURB} --><p hidden>{BLURB}</p>{BODY}<ul>{LINKS}</ul><style>p {{}}</style>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("style", STYLES)
def test_exact_match_rate_on_random_layouts(style):
    pages = [generate_page(seed, style) for seed in range(1000, 1500)]
    assert sum(main_text(page) == article for page, article in pages) >= 0.98 * len(
        pages
    )


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("just  text", "just text"),
        (f"<nav>{LINKS}</nav>", ""),
        ("<p>a<b>b<br>c</i></div><![odd]><p>&lt;d&gt; &amp;lt;", "ab\nc\n<d> &lt;"),
        ("<div>" * 5000 + "deep<script>code</script>", "deep"),
        ("<p>Again.</p>" * 30_000, "\n".join(["Again."] * 30_000)),
    ] * 2
    pages_df = spark.createDataFrame(
        [(page, "clash") for page, _ in cases], ["html", "text"]
    )
    assert extract_main_text(pages_df).collect() == cases
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_query_extracts_sample_articles(spark, corpus):
    expected = []
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        fragments = re.split("<[^>]*>", article)
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_texts(spark, corpus).collect()) == sorted(expected)
