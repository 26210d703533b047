"""Labelled web pages for training the text extractor.

Pages are put together from parts that carry their label: what sites commonly wrap around an article, and the
article's own parts. Layouts, orders and words vary from page to page.
"""

from __future__ import annotations

import random

#: Made-up words for the texts of the training pages.
WORDS = "amber brook cedar delta ember field grove harbor island juniper kettle lantern meadow north orchard pebble quarry river stone timber".split()

#: Wrappers of what isn't part of an article: tag, and words found in its class or id.
AROUND = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs toc pagination links",
    "header": "header masthead topbar logo site branding banner",
    "footer": "footer copyright legal bottom colophon",
    "aside": "sidebar aside widget related recommended trending popular more rail",
    "div": "ad ads advert advertisement adverts sponsored sponsor promo promotion cookie cookies consent notice gdpr alert popup modal overlay "
    "newsletter subscribe signup share social sharing menu navbar sidebar footer header login search tags comments banner disclaimer warning",
    "form": "form search login subscribe contact newsletter comment",
    "section": "comments comment replies reply respond discussion responses disqus reviews related newsletter feedback",
    "ul": "menu nav links social share tags pagination comments commentlist",
}
#: Wrappers of articles.
ARTICLES = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="article">', '<div class="post">', '<div class="entry-content">',
            '<section class="story">', '<div class="article-body">', '<div id="main"><div class="text">', '<article class="post">', "<div>"]


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(rng.randint(low, high)))


def _sentences(rng: random.Random, n: int) -> str:
    return " ".join(_words(rng, 1, 16).capitalize() + "." for _ in range(n))


def _around(rng: random.Random, tag: str) -> str:
    """A part that isn't text of the article."""
    mark = rng.choice(["", f' class="{rng.choice(AROUND[tag].split())}"', f' id="{rng.choice(AROUND[tag].split())}"'])
    if not mark and tag in ("div", "section", "ul"):
        mark = f' class="{rng.choice(AROUND[tag].split())}"'
    links = "".join(f'<li><a href="/{i}">{_words(rng, 1, 3)}</a></li>' for i in range(rng.randint(1, 6)))
    inner = rng.choice([links if tag == "ul" else f"<ul>{links}</ul>", f"<p>{_sentences(rng, rng.randint(1, 4))}</p>", _sentences(rng, rng.randint(1, 3)), f"&copy; {_words(rng, 1, 5)}",
                        f"<h3>{_words(rng, 1, 4)}</h3><p>{_sentences(rng, 2)}</p>", f"<label>{_words(rng, 1, 2)}</label><button>{_words(rng, 1, 1)}</button>"])
    return f"<{tag}{mark}>{inner}</{tag}>"


def _own(rng: random.Random) -> str:
    """A part of the article."""
    text = _sentences(rng, rng.choice([1, 1, 2, 5]))
    return rng.choice([f"<p>{text}</p>"] * 6 + [f"<p><b>{text}<br>", f"<h2>{_words(rng, 1, 6)}</h2>", f"<blockquote>{text}</blockquote>", f"<ul><li>{text}</li><li>{_words(rng, 2, 8)}</li></ul>",
                                              f"<pre>{text}</pre>", f'<p><a href="/x">{_words(rng, 1, 3)}</a> {text}</p>', f"<table><tr><td>{_words(rng, 1, 4)}</td></tr></table>", f"<div>{text}</div>"])


def labelled_pages(count: int, seed: int = 1) -> list[list[tuple[bool, str]]]:
    """``count`` pages, each as parts in page order with whether the part belongs to the article."""
    rng, pages = random.Random(seed), []
    tags = list(AROUND)
    for _ in range(count):
        opened = rng.choice(ARTICLES)
        head = rng.choice(["", "<header>"]) if "article" in opened else ""
        closing = "".join(f"</{t[1:].split()[0].rstrip('>')}>" for t in reversed(opened.replace("><", ">\n<").split("\n")))
        page = [(False, f"<html><head><title>{_words(rng, 2, 8)}</title></head><body>")]
        page += [(False, _around(rng, rng.choice(["nav", "header", "div", "form", "ul"]))) for _ in range(rng.randint(0, 3))]
        page.append((True, f"{opened}{head}<h1>{_words(rng, 1, 9)}</h1>{head.replace('<', '</')}"))
        for _ in range(rng.randint(1, 8)):
            page.append((True, _own(rng)))
            if rng.random() < 0.3:
                page.append((False, _around(rng, rng.choice(tags))))
        if rng.random() < 0.3:
            page.append((False, _around(rng, "section")))
        page.append((True, closing))
        page += [(False, _around(rng, rng.choice(["footer", "aside", "section", "div", "form", "nav"]))) for _ in range(rng.randint(0, 3))]
        pages.append(page)
    return pages
