"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to lines of text.  The text lengths of a few lines in a
row are summed; where that sum surges a stretch of text starts, and where it
dives to nothing the stretch ends.  The article is the stretch with the most
text and all others that belong to it.  Text in links, and in parts that name
themselves menus, adverts, forms or comments, counts as no text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
# Characters within one window from which on a text begins.
SURGE = 60

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title|object|math)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?:/>|>.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>", re.I | re.S)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav footer aside form button dialog menu head".split())
_ARTICLE = ("article", "main")
# Elements that hold other parts; the rest are lines of text.
_CONTAINERS = frozenset(("", *_ARTICLE, *"html body div section center form td".split()))
# Elements that end where one of the second kind starts, unless one of the third stands between.
_ENDED = [(frozenset(x.split()), frozenset(y.split()), frozenset(z.split())) for x, y, z in (
    ("p", "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
          "header hgroup hr main menu nav ol p pre section table ul li dt dd tr td th", "button td th caption"),
    ("li", "li", "ul ol menu table"), ("dt dd", "dt dd", "dl table"), ("option", "option optgroup", "select"),
    ("td th", "td th tr tbody thead tfoot", "table"), ("tr", "tr tbody thead tfoot", "table"), ("tbody thead tfoot", "tbody thead tfoot", "table"))]
_TABLE = frozenset("table tbody thead tfoot tr td th caption".split())
_CELLS = frozenset("td th caption".split())
_HEAD = frozenset(("head",))
# Words by which parts of a page call themselves something other than its text: first those that hold texts of their own, however long.
_OTHER_TEXTS = "comments?|disqus|replies|responses|related|recommend[^\\W_]*|cookies?|consent|gdpr"
_NAME = (f"(?:{_OTHER_TEXTS}|ads?|advert[^\\W_]*|sponsor[^\\W_]*|promo[^\\W_]*|banner|nav[^\\W_]*|menu[^\\W_]*|breadcrumbs?|sidebar|side|footer|header|masthead|"
         "notice|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|pagination|pager|widgets?|toolbar|complementary|contentinfo)")
# Words that may stand beside them; "has-sidebar" and "comments-open" say something about the text's own part.
_BESIDE = (r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|container|wrapper|wrap|inner|outer|box|bar|block|area|section|"
           r"list|item|items|links?|buttons?|icons?|posts?|articles?|stories|form|unit|slot|text|title|content|media|\d+)")
_NAMES = re.compile(rf"(?<!\S)(?:{_BESIDE}[_-]+)*{_NAME}(?:[_-]+(?:{_NAME}|{_BESIDE}))*(?!\S)", re.I)
_OTHERS = re.compile(rf"(?:^|[\s_-])(?:{_OTHER_TEXTS})(?:$|[\s_-])", re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*-)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


class Part:
    """An element of a page: what it may be set apart for, and its characters outside links."""

    __slots__ = ("name", "parent", "apart", "other", "size", "article")

    def __init__(self, name: str, parent: Part | None, apart: bool = False, other: bool = False):
        self.name, self.parent, self.apart, self.other, self.size = name, parent, apart, other, 0
        # The innermost article around, if any.
        self.article: Part | None = self if name in _ARTICLE else parent and parent.article

    def around(self) -> Iterator[Part]:
        """The part and all that hold it, from the inside."""
        part: Part | None = self
        while part:
            yield part
            part = part.parent


def _set_apart(name: str, rest: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element seems to hold something other than the page's text, and whether that is a text of its own."""
    if not rest or name in ("html", "body", *_ARTICLE):
        return name in _ASIDE or name == "header" and not in_article, False
    called = [m[0] for x in _ATTRIBUTE.findall(rest) for m in _NAMES.finditer(next(filter(None, x), ""))]
    return (name in _ASIDE or name == "header" and not in_article or bool(called) or bool(_HIDDEN.search(rest)),
            any(_OTHERS.search(x) for x in called))


def _parse(page: str) -> tuple[list[Part], list[tuple[str | None, Part, bool]]]:
    """Parts in page order, and pieces of text with their part and whether they are links; a line ends at each None."""
    top = Part("", None)
    parts, flow, held, at, in_link = [top], [], [top], 0, False
    opened: Counter[str] = Counter()

    def end(names: frozenset[str], within: frozenset[str]) -> None:
        if not any(opened[x] for x in names):
            return
        for k in range(len(held) - 1, 0, -1):
            if held[k].name in names:
                opened.subtract(x.name for x in held[k:])
                del held[k:]
                return
            if held[k].name in within:
                return

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            flow.append((page[at:found.start()], held[-1], in_link))
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not found["end"]
        if name not in _INLINE:
            flow.append((None, held[-1], False))
        if found["end"]:
            end(frozenset((name,)), frozenset() if name in ("table", "body", "html") else frozenset(("table",)) if name in _TABLE else _CELLS)
        else:
            if name not in _VOID:
                end(_HEAD, frozenset())
            if name not in _INLINE:
                for names, starts, within in _ENDED:
                    if name in starts:
                        end(names, within)
            if name not in _VOID:
                apart, other = _set_apart(name, found["rest"], held[-1].article is not None)
                if apart or name not in _INLINE or opened[name]:
                    opened[name] += 1
                    held.append(Part(name, held[-1], apart, other))
                    parts.append(held[-1])
    rest = page[at:]
    flow.append((rest[:rest.find("<")] if re.search(r"<[a-z/!]", rest, re.I) else rest, held[-1], in_link))
    return parts, flow


def _keep_wrappers(parts: list[Part]) -> None:
    """Set no part apart that holds the page's article, or most of its text."""
    total, article, best = parts[0].size, None, (False, False, 0)
    within: dict[Part | None, tuple[bool, bool]] = {None: (False, False)}
    for part in parts:
        # Comments may be articles too, and longer than the text that they are about.
        part.other = part.other and total - part.size >= SURGE
        other, apart = within[part.parent]
        within[part] = other or part.other, apart or part.apart
        rank = part.size >= SURGE, not within[part][1], part.size
        if part.name in _ARTICLE and part.size and not within[part][0] and rank > best:
            article, best = part, rank
    for part in article.around() if article else ():
        part.apart = False
    inside = {article}  # all parts where there is none
    for part in parts:
        if part.parent in inside:
            inside.add(part)
        if part.apart and not part.other and 2 * part.size > total and part in inside:
            part.apart = False


def text_lines(page: str) -> list[tuple[str, int, Part | None]]:
    """(text, characters outside links, part) of each line; empty lines stand where parts of the page meet."""
    parts, flow = _parse(page)
    for text, part, in_link in flow:
        if text and not in_link:
            part.size += len(text.strip())
    for part in reversed(parts[1:]):
        part.parent.size += part.size
    _keep_wrappers(parts)
    gone: dict[Part, bool] = {}
    for part in parts:
        gone[part] = part.apart or part.parent is not None and gone[part.parent]
    lines: list[tuple[str, int, Part | None]] = []
    pieces: list[str] = []
    linked, article, gap, home = 0, None, False, parts[0]
    for piece, part, in_link in [*flow, (None, parts[0], False)]:
        if piece is None:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                lines.append((text, max(0, len(text) - linked), home))
            pieces.clear()
            linked = 0
        elif gone[part]:
            gap |= part.article is None
        elif piece.strip() or pieces:
            if not pieces and (gap or part.article is not article):
                lines.extend([("", 0, None)] * WINDOW)
            if not pieces:
                home = part
            gap, article = False, part.article
            pieces.append(piece)
            linked += len(piece) * in_link
    return lines


def _home(part: Part) -> Part:
    """The article around a part, or else the innermost container."""
    return part.article or next(x for x in part.around() if x.name in _CONTAINERS)


def _stretches(lines: list[tuple[str, int, Part | None]]) -> list[tuple[int, int, int, bool]]:
    """(start, stop, characters outside links, whether they surge) of each run of lines up to where the text dives to nothing."""
    sizes = [n for _, n, _ in lines] + [0] * WINDOW
    found, start = [], None
    for k in range(len(lines) + 1):
        total = sum(sizes[k:k + WINDOW])
        if start is None and sizes[k]:
            start, surges = k, False
        if start is not None:
            surges |= total >= SURGE
            if not total:
                found.append((start, k, sum(sizes[start:k]), surges))
                start = None
    return found


def main_text(page: str | None) -> str:
    """The stretch that holds the most text and those that belong to it, in page order, joined by spaces.

    Within an article all stretches belong together.  Elsewhere those do that
    surge, and either share a container or are dense: ``SURGE`` characters in a
    line on average, in containers that stand side by side.
    """
    lines = text_lines(page or "")
    found = _stretches(lines)
    best = max(found, key=lambda x: (x[3], x[2], -x[0]), default=None)
    if not best:
        return ""

    def homes(stretch: tuple[int, int, int, bool]) -> set[Part]:
        return {_home(part) for _, n, part in lines[stretch[0]:stretch[1]] if n and part}

    own = homes(best)
    beside = own | {x.parent for x in own}

    def belongs(stretch: tuple[int, int, int, bool]) -> bool:
        start, stop, size, surges = stretch
        other = homes(stretch)
        if stretch == best or not own.isdisjoint(other):
            return stretch == best or surges or any(x.article for x in own & other)
        dense = size >= SURGE * sum(n > 0 for _, n, _ in lines[start:stop])
        return surges and dense and not any(x.article for x in own | other) and not beside.isdisjoint(other | {x.parent for x in other})

    return " ".join(text for x in found if belongs(x) for text, _, _ in lines[x[0]:x[1]] if text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of ``page_id, url, html``; the text is empty where a page has none or is null."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"],
                                   "text": pa.array([main_text(x.as_py()) for x in batch["html"]], pa.string())})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
