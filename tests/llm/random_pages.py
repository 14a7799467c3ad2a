"""Synthetic web pages with a known article, surrounding boilerplate and randomized markup."""

from random import Random

from tests.llm.support import generate_text

STYLES = ["semantic", "named", "opaque"]

# The semantic tag and CSS class that identify each page section.
PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "main-menu"),
    "notice": ("dialog", "cookie-notice"),
    "article": ("article", "post"),
    "advert": ("aside", "ad-box"),
    "comments": ("section class=comments", "comments"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "site-footer"),
}


def generate_page(seed: int, style: str) -> tuple[str, str]:
    """Return a page and its article text. In ``opaque`` style, no tag or class names a section."""
    rng = Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng, rng.randint(min_words, max_words))

    def wrap_in_div(content: str) -> str:
        return f"<div class={rng.choice('xyz')}{rng.randrange(10**4)}>{content}</div>"

    def render_section(kind: str, content: str, probability: float = 0.7) -> str:
        tag, css_class = PAGE_SECTIONS[kind]
        html_by_style = {
            "semantic": f"<{tag}>{content}</{tag.split()[0]}>",
            "named": f"<div class={css_class}>{content}</div>",
            "opaque": wrap_in_div(content),
        }
        return html_by_style[style] if rng.random() < probability else ""

    def render_links() -> str:
        items = (
            f"<li><a href=/{i}>{random_text(1, 6)}</a>"
            for i in range(rng.randint(3, 12))
        )
        return f"<ul>{''.join(items)}</ul>"

    article_lines = [random_text(3, 8).rstrip(".")]

    def add_line(tag: str, min_words: int, max_words: int) -> str:
        article_lines.append(random_text(min_words, max_words))
        return f"<{tag}>{article_lines[-1]}</{tag}>"

    header = f"<h1>{article_lines[0]}</h1>"
    if rng.random() < 0.2:
        header = wrap_in_div(header + add_line("p", 15, 40))
    paragraph_tag = rng.choice(["p", "p", "div"])

    def add_paragraphs() -> str:
        body = "".join(
            add_line(paragraph_tag, 15, 90) for _ in range(rng.randint(1, 4))
        )
        if rng.random() < 0.3:
            body += f"<ul>{add_line('li', 2, 9)}{add_line('li', 2, 9)}</ul>"
        return body

    wrapper = rng.choice(
        ["{}", "{}", "<section>{}</section>", "<div class=text>{}</div>"]
    )
    body = wrapper.format(add_paragraphs())
    for _ in range(rng.randint(0, 3)):
        body += render_section("advert", f"<a href=/buy>{random_text(5, 20)}</a>", 0.3)
        body += wrapper.format(add_line("h2", 2, 5) + add_paragraphs())
    body = rng.choice([body, wrap_in_div(body)])
    comments = (
        f"<div class=r><div class=who><a href=/u>Ann</a></div><p>{random_text(5, 70)}</p></div>"
        for _ in range(rng.randint(2, 15))
    )
    main_sections = [
        render_section("article", header + body, 1)
        + render_section(
            "comments", f"<h3>{random_text(1, 2)}</h3>{''.join(comments)}"
        ),
        render_section(
            "sidebar",
            f"<h3>{random_text(1, 3)}</h3><p>{random_text(8, 40)}</p>{render_links()}",
        ),
    ]
    rng.shuffle(main_sections)
    site_link = rng.choice(["<a href=/>Site</a>", "<h1><a href=/>Site</a></h1>"])
    page = (
        render_section("notice", f"<p>{random_text(10, 35)}</p><button>OK</button>")
        + render_section("header", f"{site_link}<p>{random_text(3, 10)}</p>")
        + render_section("menu", render_links())
        + wrap_in_div("".join(main_sections))
        + render_section("footer", f"<p>{random_text(5, 30)}</p>{render_links()}")
    )
    return page, "\n".join(article_lines)
