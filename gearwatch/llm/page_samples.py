"""Labelled web pages to learn from, put together by rule: every part of a page
is known to be article text or not."""

from __future__ import annotations

import random

# Elements that can hold the article, and parts around or inside it.
ARTICLES = ["article", "main", 'div class="content"', 'div class="post-body"', 'div id="story"', 'section class="entry"', "div"]
OUTSIDE = {
    "menu": ["nav", 'div class="menu"', 'ul class="navbar"', 'div id="breadcrumb"'],
    "top": ["header", 'div class="header"', 'div id="masthead"'],
    "side": ["aside", 'div class="sidebar"', 'section class="related"', 'div class="widget"'],
    "advert": ['div class="ad"', 'div class="advert"', 'aside class="sponsored"', 'div id="promo"'],
    "notice": ['div class="cookie-notice"', 'div id="consent"', 'div class="alert"', 'div role="alert"'],
    "form": ["form", 'form class="newsletter"', 'div class="subscribe"', 'div class="share"'],
    "comment": ['section class="comments"', 'div id="comments"', 'ol class="commentlist"', 'div class="comment"'],
    "foot": ["footer", 'div class="footer"', 'div id="copyright"'],
}


def _words(rng: random.Random, low: int, high: int, stop: str = ".") -> str:
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize() + stop


def _part(rng: random.Random, kind: str) -> str:
    """The inside of a part that is not article text."""
    if kind == "menu" or rng.random() < 0.2:
        return "<ul>" + "".join(f'<li><a href="/">{_words(rng, 1, 3, "")}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"
    text = _words(rng, 2, 60 if kind in ("comment", "side", "advert") else 25, rng.choice([".", ".", ""]))
    if kind == "foot":
        text = rng.choice(["&copy; ", "", "&copy; 2020 "]) + text
    if kind == "form":
        return f"<label>{text}</label><input name=q><button>{_words(rng, 1, 2, '')}</button>"
    wrapped = rng.choice(["{}", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"]).format(text)
    return wrapped + (f"<p>{_words(rng, 5, 40)}</p>" if kind == "comment" or rng.random() < 0.3 else "")


def _within(element: str, inside: str) -> str:
    return f"<{element}>{inside}</{element.split()[0]}>"


def labelled_page(seed: int) -> list[tuple[str, bool]]:
    """A page as pieces of HTML in order, each with whether its text belongs to
    the article."""
    rng = random.Random(seed)
    page = [("<body>", False)]

    def around(kinds: list[str], chance: float) -> None:
        for kind in kinds:
            if rng.random() < chance:
                page.append((_within(rng.choice(OUTSIDE[kind]), _part(rng, kind)), False))

    around(["notice", "top", "menu", "advert", "side"], 0.5)
    article = rng.choice(ARTICLES)
    page.append((f"<{article}>", False))
    if rng.random() < 0.8:
        page.append((f"<h1>{_words(rng, 1, 12, rng.choice(['', '.']))}</h1>", True))
    for _ in range(rng.choice([1, 2, 4, 8, 15])):
        kind = rng.random()
        if kind < 0.8:
            page.append((f"<p>{_words(rng, 1, rng.choice([3, 30, 120]), rng.choice(['.', '.', '.', '']))}</p>", True))
        elif kind < 0.88:
            page.append((f"<{(tag := rng.choice(['h2', 'h3', 'blockquote', 'pre']))}>{_words(rng, 2, 10, '')}</{tag}>", True))
        elif kind < 0.94:
            page.append(("<ul>" + "".join(f"<li>{_words(rng, 2, 20)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>", True))
        else:
            around([rng.choice(["advert", "side", "form", "notice"])], 1)
    if rng.random() < 0.2:
        around(["comment", "form"], 0.7)
    page.append((f"</{article.split()[0]}>", False))
    around(["form", "comment", "side", "advert", "menu", "foot"], 0.5)
    return page
