"""Main text of web pages, found by agreement among the pages of a host.

On each page the containers are scored by the text they hold outside links.  The best is
widened to the one around all headings, paragraphs and lists that aren't beside the
content.  Every page votes for the path of that container, tag and class names without
their numbers, and the votes are summed for each host.  All pages are then read again by their host's path; a
page without that path falls back to its own best container.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title|object|canvas|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # A quote has a meaning only at the start of an attribute's value.
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?|[^>=])*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that run on within a block; a line break counts as a blank.
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article aside blockquote body center dialog div dl fieldset figure footer form header li main nav ol section table tbody td tr ul".split())
WHOLE = re.compile(r".*?/(?:article|main)(?=[./]|$)[^/]*")
#: Elements, and words in class names, of what surrounds a page's text.
BESIDE = frozenset("aside dialog footer nav head".split())
BESIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter"
    r"|notices?|popup|promo\w*|recommended|related|replies|reply|responses|share|sharing|side[_-]?(?:bar|box|column|menu|nav|panel)|social|sponsor\w*|subscribe|widget)(?=$|[\s_\d-])"
    r"(?![_-](?:and|for|in|of|on|the|to|with)[_-])", re.I
)
#: Elements whose text is content, however short; elsewhere short texts are labels.
LISTS = re.compile(r"(?:/(?:li|ol|ul|dl)(?:\.[^/]*)?)+$")
PROSE = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
LABEL_CHARS = 40
#: Names of what readers add, which is often longer than the page's own text.
REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|reply|responses)(?=$|[\s_\d-])", re.I)


class Block(NamedTuple):
    path: str
    text: str
    linked: int  # characters within links
    element: str = ""

    def leads_away(self) -> bool:
        return 2 * self.linked >= len(self.text)

    def is_content(self) -> bool:
        return not self.leads_away() and (self.element in PROSE or len(self.text) >= LABEL_CHARS)


def _content(found: list[tuple[Block, tuple[int, ...]]], shares: list[float]) -> list[Block]:
    """The blocks outside doubtful containers, and those in ones that hold more than their share of the text outside links.

    ``found`` has each block with the doubtful containers around it.  A page with text in an
    article or main element outside these needs none of them.
    """
    if any(not around and WHOLE.match(block.path) for block, around in found):
        return [block for block, around in found if not around]
    held, total = [0] * len(shares), 0
    for block, around in found:
        weight = len(block.text) - block.linked
        total += weight
        for i in around:
            held[i] += weight
    return [block for block, around in found if all(held[i] > shares[i] * total for i in around)]


def blocks(html: str) -> list[Block]:
    """The non-empty blocks of text of a page in order, but for those beside its content."""
    found: list[tuple[Block, tuple[int, ...]]] = []
    shares: list[float] = []  # for each form or container named like something beside the content
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]  # open containers: tag, path, whether beside the content, doubtful ones around
    parts: list[str] = []
    linked, in_link, at, element = 0, False, 0, ""

    def end_block() -> None:
        nonlocal linked
        if parts and not stack[-1][2] and (text := " ".join(unescape("".join(parts)).split())):
            found.append((Block(stack[-1][1], text, min(linked, len(text)), element), stack[-1][3]))
        parts.clear()
        linked = 0

    for m in MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if not m[3]:
            continue
        closing, tag = bool(m[2]), m[3].lower()
        if tag == "a":
            in_link = not closing
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        element = "" if closing else tag
        if tag not in CONTAINERS and tag != "head":
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif not m[4].rstrip().endswith("/"):
            if tag == "body":
                del stack[1:]
            names = " ".join("".join(x) for x in NAMES.findall(m[4]))
            inside = "/article" in stack[-1][1] or "/main" in stack[-1][1]
            beside = stack[-1][2] or tag in BESIDE or tag == "header" and not inside
            around = stack[-1][3]
            if tag == "form" or names and tag not in ("body", "main", "article") and BESIDE_NAMES.search(names):
                around = (*around, len(shares))
                shares.append(0.8 if REPLIES.search(names) else 0.5)
            step = ".".join([tag, *re.sub(r"\d+", "", names).split()])
            stack.append((tag, f"{stack[-1][1]}/{step}", beside, around))
    if at < len(html):
        parts.append(html[at:])
    end_block()
    return _content(found, shares)


def densest_path(found: list[Block]) -> str:
    """The path of the container that holds most text outside links.

    A block counts for its container and half for the one around it.  A container within an
    article or the main element stands for the whole of that.
    """
    scores: dict[str, float] = defaultdict(float)
    for block in found:
        weight = len(block.text) - block.linked
        whole = WHOLE.match(block.path)
        path = whole[0] if whole else block.path
        scores[path] += weight
        if not whole:
            scores[path.rpartition("/")[0]] += weight / 2
    return max(sorted(scores), key=scores.__getitem__, default="")


def below(found: list[Block], path: str) -> list[Block]:
    return [x for x in found if x.path == path or x.path.startswith(path + "/")]


def best_path(found: list[Block]) -> tuple[str, float]:
    """The path of the container around the page's content, and its share of the text outside links."""
    path = densest_path(found)
    if not WHOLE.match(path):
        steps = [x.path.split("/") for x in found if x.is_content()] + [path.split("/")]
        path = "/".join(os.path.commonprefix(steps))
        # Without links beside it, what surrounds the container is no menu but more of the text.
        while "/" in path[1:] and not any(x.leads_away() for x in below(found, path.rpartition("/")[0])):
            path = path.rpartition("/")[0]
    held, total = (sum(len(x.text) - x.linked for x in part) for part in (below(found, path), found))
    return path, held / max(1, total)


def belongs(block: Block, started: bool, dense: str) -> bool:
    """Whether a block beside the densest container, at ``dense``, is a part of the page's text.

    Prose is.  Short texts, such as an author's name or a closing line, are once the text has
    ``started``; before it they are labels.  Of links, headlines and lists that lie right in a
    container around the text are; those in containers of their own lead elsewhere.
    """
    if block.is_content():
        return True
    if not block.leads_away():
        return started
    return block.element == "h1" or started and f"{dense}/".startswith(LISTS.sub("", block.path) + "/")


def text_at(found: list[Block], path: str | None) -> str:
    """The blocks in and below ``path``, one to a line; if there are none, those of the page's own best container.

    Beside the densest container there, only blocks that :func:`belongs` finds to be of the text count.
    """
    for wanted in (path, best_path(found)[0]):
        if wanted is not None and (inside := below(found, wanted)):
            densest = densest_path(inside)
            dense, kept = {id(x) for x in below(inside, densest)}, []
            started = not any(x.leads_away() for x in inside)  # only pages with links there have labels
            for x in inside:
                if id(x) in dense or belongs(x, started, densest):
                    kept.append(x.text)
                    started = True
            return "\n".join(kept)
    return ""


def host(url: str = "url") -> Column:
    """The host of a URL in lower case; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [best_path(blocks(html)) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array([x for x, _ in votes], pa.string()), pa.array([x for _, x in votes], pa.float64())], ["host", "path", "vote"]
        )


def _extract(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)
            texts = pa.array([text_at(blocks(html), path) for html, path in pages], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in names], texts], [*names, "text"])

    return run


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): for each host of ``pages`` (url, html) the container path with most votes, the first by name of several."""
    seen = pages.select(host().alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    votes = seen.mapInArrow(_vote, "host string, path string, vote double").where("vote > 0")
    summed = votes.groupBy("host", "path").agg(F.sum(F.round("vote", 6).cast("decimal(20,6)")).alias("votes"))
    return summed.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html): the main text, one block to a line.

    Character references are decoded and white space within a block is one blank.  Null or
    empty pages, and those without text beside menus and the like, have an empty text.
    Pages without a host in their URL agree among themselves.  Repeated rows each get a row.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host().alias("host"))
    return own.join(host_paths(pages), "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        _extract(["page_id", "url"]), f"page_id {kind}, url string, text string"
    )
