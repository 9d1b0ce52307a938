"""Cutting HTML into its leaf blocks of text, and describing each block."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
# The head has no end of its own: its tags may be left out, and what it holds is
# skipped or has no text.
VOID = frozenset("area base br col embed head hr img input link meta source track wbr".split())
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# What the names that pages give to their parts say about them.
HINTS = {
    "advert": r"ads?|advert\w*|sponsor\w*|promo\w*|banner-?ad|dfp|outbrain|taboola",
    "comment": r"comments?|commentlist|disqus|replies|reply|respond|discussion|reviews?",
    "side": r"side\w*|aside|related|recommend\w*|widget|rail|trending|popular|more",
    "menu": r"nav\w*|menu|breadcrumbs?|crumbs|pagination|pager|toc|toolbar|skip",
    "foot": r"foot\w*|copyright|legal|imprint|colophon|bottom",
    "top": r"head|header|masthead|topbar|logo|brand|site-?title|banner",
    "notice": r"cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|paywall|privacy",
    "form": r"form|newsletter|subscribe|signup|login|search\w*|share|social|sharing|follow",
    "body": r"content|article\w*|post\w*|entry\w*|story\w*|body|main|text|prose",
}
HINT_WORDS = {name: re.compile(rf"(?:{words})", re.I) for name, words in HINTS.items()}
NAME_PART = re.compile(r"[A-Za-z]+")


class Block(NamedTuple):
    text: str
    tags: tuple[str, ...]
    names: tuple[str, ...]
    linked: int


def _hints(attributes: str) -> tuple[str, ...]:
    given = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes))
    if not given:
        return ()
    parts = NAME_PART.findall(given)
    return tuple(hint for hint, words in HINT_WORDS.items() if any(words.fullmatch(p) for p in parts))


def leaf_blocks(html: str) -> list[Block]:
    """The texts between block-level tags in page order, with the tags and name
    hints of all elements around them and the number of linked characters.

    Character references are decoded and white space becomes one space. Scripts,
    styles, comments and the page title are no text. Missing end tags are
    supplied as browsers do; an end tag without a start is ignored.
    """
    blocks, stack, pieces, links = [], [], [], 0
    linked, at = 0, 0

    def close_block() -> None:
        nonlocal pieces, linked
        text = SPACE.sub(" ", unescape("".join(pieces))).strip() if pieces else ""
        if text:
            blocks.append(Block(text, tuple(t for t, _ in stack), tuple(dict.fromkeys(h for _, hs in stack for h in hs)),
                                min(linked, len(text))))
        pieces, linked = [], 0

    for token in TOKEN.finditer(html):
        if token.start() > at:
            piece = html[at:token.start()]
            pieces.append(piece)
            linked += len(piece) if links else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if token[2] else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        close_block()
        if token[2]:
            open_tags = [t for t, _ in stack]
            if tag in open_tags:
                del stack[len(stack) - 1 - open_tags[::-1].index(tag):]
        elif tag not in VOID:
            while stack and (stack[-1][0] in CLOSED_BY_NEXT.get(tag, ()) or stack[-1][0] == "p"):
                stack.pop()
            stack.append((tag, _hints(token[4])))
    if at < len(html):
        pieces.append(html[at:])
    close_block()
    return blocks


def describe(block: Block) -> list[str]:
    """The block's features: the tags and hints around it, and how its text looks."""
    text, size = block.text, len(block.text)
    share = 4 * block.linked // max(size, 1)
    return [
        "always",
        *{f"in {t}" for t in block.tags},
        f"own {block.tags[-1] if block.tags else 'none'}",
        *(f"named {h}" for h in block.names),
        f"length {min(size.bit_length(), 11)}",
        f"linked {share}",
        "sentence" if text[-1] in ".!?…\"”»。" else "no sentence",
        "rights" if "©" in text or "(c)" in text else "no rights",
    ]
