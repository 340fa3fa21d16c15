"""Main text of web pages by line-block distribution.

Markup is stripped to lines, one per block element.  Lines of menus,
headers, footers, side bars, notices, adverts, forms and reader comments,
told by their elements or the words of their class and id, count as empty; so
do lines outside article elements if these hold most of the other text.  A
block that only its class or id sets aside, but that holds most of the text (of
the articles, if one lies outside such blocks), is a wrapper and counts.  The text
lengths of a few neighbouring lines are summed over the page; the main text
lies between the point where the sums surge and the point where they dive
for good, and every line with text in between is kept.

Edge cases: a null page or one without text gives an empty string; elements
that are never closed end with the element around them; a page cut off in
the middle of a tag ends there; stray quotes in a tag belong to it; repeated
rows are extracted alike.  Time grows in proportion to the page, however
broken it is.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Lines whose text lengths are summed.
WINDOW = 5
#: Characters in a window that are no surge yet on pages without an article element.
QUIET = 40

#: Blocks set aside within each other that are told apart; deeper ones share the fate of those around them.
MOST_NESTED = 32

#: A comment, a declaration or a tag with its attributes.  Possessive repeats
#: keep the time in proportion to the page: a quote that nothing closes belongs
#: to an unquoted value, and a tag that nothing closes runs to the end.
_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?--!?>|.*+)|<[!?][^>]*+>?|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<marks>(?:[\s/]++"""
    r"""|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)*+)>?""",
    re.I | re.S,
)
#: Elements whose content is no text.  Without an end tag the first ones run to the
#: end of the page, as in a browser; the others are then taken as empty.
_RAW, _HIDDEN = frozenset("script style title textarea".split()), frozenset("noscript template iframe svg".split())
_HIDDEN_END = re.compile(rf"</({'|'.join(sorted(_RAW | _HIDDEN))})(?=[\s/>]|\Z)[^>]*+>?", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that never hold main text, and words of a class, id or role that say the same.
_ASIDE = frozenset("nav header footer aside form button select dialog menu".split())
_ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer"
    r"|sidebar|aside|comments?|disqus\w*|repl(?:y|ies)|cookies?|consent|notices?|newsletter|subscribe|share|social"
    r"|related|popup|modal|login|signup|search)(?=$|[\s_-])",
    re.I,
)
#: Those that count within an article, whose own parts have headers and other names too.
_ARTICLE_ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|aside|comments?|disqus\w*|repl(?:y|ies)|cookies?"
    r"|consent|notices?|newsletter|subscribe|related)(?=$|[\s_-])",
    re.I,
)
#: Those that name readers' comments and teasers, which may be longer than the main text.
_BESIDES_WORDS = re.compile(
    r"(?:^|[\s_-])(?:comments?|disqus\w*|repl(?:y|ies)|related|sponsor\w*|promo\w*|cookies?|consent)(?=$|[\s_-])", re.I
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a following one of their kind, or a block, closes.
_OPEN_ENDED = frozenset("p li dt dd tr td th option".split())


def _wrappers(sizes: list[int], asides: list[tuple[int, ...]], within: list[bool]) -> set[int]:
    """Blocks that are set aside by name but hold most of the text, of articles
    alone if one lies outside such blocks.  Block 0 stands for all that its
    element sets aside, negative ones for comments and teasers, which count
    only if an article has no other place."""
    articles = any(inside and not blocks for inside, blocks in zip(within, asides))
    for besides in (False, True) if any(within) else (False,):
        held: Counter[int] = Counter()
        total = 0
        for size, blocks, inside in zip(sizes, asides, within):
            if (inside or not articles) and 0 not in blocks and (besides or min(blocks, default=1) > 0):
                total += size
                held.update(dict.fromkeys(blocks, size))
        if total:
            return {block for block, size in held.items() if 2 * size > total}
    return set()


def page_lines(html: str) -> tuple[list[str], list[int], bool]:
    """Text of each line, the length that counts for main text, and whether
    article elements hold it."""
    lines, asides, within = [], [], []
    words: list[str] = []
    open_: list[tuple[str, tuple[int, ...], bool]] = []  # name, blocks set aside around it, within an article
    places: defaultdict[str, list[int]] = defaultdict(list)  # where elements of each name lie in open_
    blocks: list[int] = []  # where those lie that are no inline elements
    aside: tuple[int, ...] = ()
    article, n_blocks = False, 0
    ends: defaultdict[str, deque[re.Match]] = defaultdict(deque)
    for end in _HIDDEN_END.finditer(html):
        ends[end[1].lower()].append(end)

    def end_line() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            lines.append(text)
            asides.append(aside)
            within.append(article)

    def close(depth: int) -> None:
        while len(open_) > depth:
            name = open_.pop()[0]
            places[name].pop()
            if name not in _INLINE:
                blocks.pop()

    at = 0
    while token := _TOKEN.search(html, at):
        words.append(unescape(html[at : token.start()]))
        at = token.end()
        name = (token["name"] or "").lower()
        if name in _RAW or name in _HIDDEN:
            if not token["end"] and not (name in _HIDDEN and token["marks"].endswith("/")):
                while ends[name] and ends[name][0].start() < at:
                    ends[name].popleft()
                at = ends[name][0].end() if ends[name] else len(html) if name in _RAW else at
            continue
        if not name:
            continue
        if name not in _INLINE:
            end_line()
        if token["end"]:
            if places[name]:
                depth = places[name][-1]
                if name in _INLINE and blocks and blocks[-1] > depth:
                    continue
                if aside != (open_[depth - 1][1] if depth else ()):
                    end_line()
                close(depth)
        elif name not in _VOID:
            if name not in _INLINE and blocks:
                inner = open_[blocks[-1]][0]
                if inner == "p" or inner == name and name in _OPEN_ENDED:
                    close(blocks[-1])
            inside, main = (open_[-1][1], open_[-1][2]) if open_ else ((), False)
            marks = " ".join(filter(None, sum(_NAMED.findall(token["marks"]), ())))
            named = _ARTICLE_ASIDE_WORDS if main else _ASIDE_WORDS
            if name in _ASIDE:
                end_line()
                inside = (0,)
            elif 0 not in inside and len(inside) < MOST_NESTED and name not in ("html", "body", "article", "main") and named.search(marks):
                end_line()
                n_blocks += 1
                inside += (-n_blocks if _BESIDES_WORDS.search(marks) else n_blocks,)
            places[name].append(len(open_))
            if name not in _INLINE:
                blocks.append(len(open_))
            open_.append((name, inside, main or name in ("article", "main")))
        aside, article = (open_[-1][1], open_[-1][2]) if open_ else ((), False)
    words.append(unescape(html[at:]))
    end_line()
    sizes = [len(line) for line in lines]
    wrappers = _wrappers(sizes, asides, within)
    counts = [n if wrappers.issuperset(blocks) else 0 for n, blocks in zip(sizes, asides)]
    in_articles = [n if inside else 0 for n, inside in zip(counts, within)]
    trusted = 2 * sum(in_articles) > sum(counts)
    return lines, in_articles if trusted else counts, trusted


def main_text(html: str | None) -> str:
    """The lines between surge and dive, one per line of the result."""
    lines, counts, in_articles = page_lines(html or "")
    length = np.array(counts, dtype=np.int64)
    if not length.any():
        return ""
    sums = np.convolve(length, np.ones(WINDOW, np.int64))
    quiet = 0 if in_articles and (length == 0).any() else min(QUIET, int(sums.max()) - 1)
    # sums[i] ends with line i, sums[i + WINDOW - 1] starts with it.
    text = length > 0
    surge = np.flatnonzero(text & (sums[WINDOW - 1 :] > quiet))[0]
    dive = np.flatnonzero(text & (sums[: len(length)] > quiet))[-1]
    return "\n".join(line for line, n in zip(lines[surge : dive + 1], counts[surge : dive + 1]) if n)


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extracted_text(html: str) -> Column:
    """Main text of the column ``html``."""
    return _main_texts(F.col(html))
