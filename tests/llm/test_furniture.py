"""Test extraction on synthetic pages with in-article boilerplate or boilerplate-like wrappers."""

from random import Random

import pytest

from slottrace.llm.main_text import main_text
from tests.llm.support import generate_text

random = Random(1)
PARAGRAPHS = [generate_text(random, num_words) for num_words in (60, 45, 80)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = "\n".join(["A title", *PARAGRAPHS])
H1, H2 = (f"<h{level}>A title</h{level}>{BODY}" for level in (1, 2))
BLURB = generate_text(random, 30)
ESSAY = f"<p>{generate_text(random, 300)}</p>" * 3

BOILERPLATE_WITHIN_ARTICLE = {
    "nested articles": f"<article><b>Ann</b>{ESSAY}</article>" * 3,
    "inline advert": f"<ins class=adsbygoogle>{BLURB}</ins>",
    "custom element": f"<cookie-banner><p>{BLURB}</p></cookie-banner>",
    "spoken label": f"<section aria-label='Reader comments'>{ESSAY}</section>",
    "advert slot": f"<div data-ad-slot=3>{BLURB}</div>",
    "microdata": f"<div itemprop=comment>{ESSAY}</div>",
    "joined names": f"<div id=usercomments>{ESSAY}</div><div class=adbox>{BLURB}</div>",
    "headed section": f"<section><h2>Comments (2)</h2><h3>Ann</h3>{ESSAY}</section>",
    "bare heading": f"<h2>12 Kommentare</h2>{ESSAY}",
    "for screen readers": "<span class=sr-only>End of the article</span>",
}

BOILERPLATE_AROUND_ARTICLE = {
    "state class": f"<div class='post comments-open'>{H2}</div><div id=comments>{ESSAY}</div>",
    "layout class": f"<div class=content-sidebar><div>{H1}</div><div class=sidebar>{BLURB}</div>"
    f"</div><div id=comments>{ESSAY}</div>",
    "whole page": f"<div class=sidebar-left><article>{H2}</article><aside>{BLURB}</aside></div>",
    "form": f"<form><div class=menu><a href=/>Home</a></div><div>{H2}</div></form>",
    "custom layout": f"<sidebar-layout><div>{H1}</div><aside>{ESSAY}</aside></sidebar-layout>",
    "main by role": f"<div class=x>{ESSAY}</div><div role=main>{H1}</div>",
    "lesser title": f"<div class=x>{ESSAY}</div><article>{H2}</article>",
    "sibling articles": f"<main><article>{H1}</article><article>{ESSAY}</article></main>",
}


@pytest.mark.parametrize("kind", BOILERPLATE_WITHIN_ARTICLE)
def test_removes_boilerplate_within_article(kind):
    assert (
        main_text(f"<article>{H1}{BOILERPLATE_WITHIN_ARTICLE[kind]}</article>")
        == ARTICLE
    )


@pytest.mark.parametrize("kind", BOILERPLATE_AROUND_ARTICLE)
def test_extracts_article_despite_wrappers_and_siblings(kind):
    assert main_text(BOILERPLATE_AROUND_ARTICLE[kind]) == ARTICLE


def test_keeps_content_that_resembles_boilerplate():
    extra_html = (
        f"<h2>Advertisement</h2><p>{BLURB}</p>"
        "<h2><span class=header-text>Comments on the method</span></h2>"
        "<pre>x = 1 <span class=comment># one</span></pre>"
        "<section aria-label='How social media work'><p class=commentary>Kept.</p></section>"
    )
    expected_lines = [ARTICLE, "Comments on the method", "x = 1 # one", "Kept."]
    assert main_text(f"<article>{H1}{extra_html}</article>") == "\n".join(
        expected_lines
    )


def test_boilerplate_only_page_yields_empty_text():
    page = (
        f"<div id=header><h1>Site</h1><p>{BLURB}</p></div>"
        f"<div class=sidebar><h2>About</h2>{ESSAY}<div class=ad>{BLURB}</div></div>"
    )
    assert main_text(page) == ""
