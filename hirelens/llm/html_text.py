"""Main text of web pages by consensus of the pages of a host.

Pages of a host share templates.  On each page the containers are scored by
the running text they hold, and the page votes for the path of its best one, a
chain of tags with their classes in which numbers are left out.  Spark counts
the votes of each host.  Then every page is read again and gives the blocks
inside its host's winning path, with the headings and running text around it;
a page that has no such container uses its own best one.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import materialise

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<[a-zA-Z][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([\w:-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_RIGHTS = re.compile(r"^\s*(?:©|copyright\b)|\ball rights reserved\b", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not markup, or never text of a page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "object", "math", "xmp"}

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: Elements that hold other blocks and can be the main container.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center", "blockquote", "form", "nav", "aside",
              "header", "footer", "figure", "dialog", "fieldset", "details"}

#: Elements that begin and end a block of text.
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead",
                       "tbody", "tfoot", "tr", "pre", "figcaption", "caption", "address", "hr", "summary", "menu",
                       "select", "button", "head"}
BLOCKS -= {"td"}

#: Elements without main text, and words of classes, ids and roles that mark
#: menus, adverts, notices, forms and comments.
LEFT_OUT = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "head", "fieldset"}
LEFT_OUT_WORDS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie
cookies consent gdpr notice notices notification popup modal overlay sidebar menu nav navbar navigation breadcrumb
breadcrumbs footer masthead toolbar share sharing social related recommended recommendations comment comments disqus
reply replies newsletter subscribe subscription signup login search pagination pager complementary contentinfo
""".split())

#: Words that may stand beside those in one name: site-footer is a footer, but
#: has-sidebar, category-social and content-sidebar name something else.
PLAIN_WORDS = set("""site page post posts entry main top bottom left right primary secondary bar box block container wrapper wrap
widget widgets list links link items item section area slot unit inner outer global mobile desktop buttons button icons form
""".split())

#: Comments often are longer than what they are about.
COMMENT_WORDS = {"comment", "comments", "disqus", "reply", "replies"}

#: Characters of running text that no advert or notice beside a very short
#: article has.
LONG_TEXT = 200

#: Page headers go, those of an article hold its title.
HEADER_WORDS = {"header", "banner"}

#: Start tags that end an open element of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}

#: How far a container's tag speaks for it, and how a block counts for each
#: container further out.
TAG_WEIGHT = {"article": 1.5, "main": 1.3, "body": 0.8, "html": 0.5}
OUTWARD = 0.9


class Block(NamedTuple):
    """Text of one block, its characters in links, the paths of the
    containers around it, innermost last, and its element."""

    text: str
    linked: int
    paths: tuple[str, ...]
    tag: str


class _Element(NamedTuple):
    tag: str
    paths: tuple[str, ...]
    left_out: bool
    asides: tuple[int, ...] = ()


def _left_out(tag: str, attributes: str, inside_article: bool) -> tuple[bool, set[str]]:
    """Whether an element is no text of the page whatever it holds, and the
    words of its names that speak against it."""
    if tag in ("html", "body", "main"):
        return False, set()
    if tag in LEFT_OUT or tag == "header" and not inside_article:
        return True, set()
    if not attributes:
        return False, set()
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    hidden = re.search(r"display\s*:\s*none", named.get("style", "")) or re.search(r"(?:^|\s)hidden(?:\s|$|=)", attributes)
    against = set()
    if tag != "article":
        listed = LEFT_OUT_WORDS if inside_article else LEFT_OUT_WORDS | {"header"}
        for name in " ".join(named.get(key, "") for key in ("class", "id", "role")).split():
            words = {w.lower() for w in _NAME_PARTS.findall(name) if len(w) > 1}
            if words <= listed | PLAIN_WORDS:
                against |= words & listed
    return bool(hidden), against


def _without_asides(blocks: list[Block], asides: list[tuple[int, ...]], comments: set[int]) -> list[Block]:
    """The blocks outside elements whose names speak against them.  An element
    with most of the page's running text stays whatever its name; a short one or
    one of comments only if there is no other text."""
    sizes: dict[int, int] = defaultdict(int)
    total = spoken = 0
    for block, around in zip(blocks, asides):
        size = max(0, len(block.text) - 2 * block.linked)
        total += size
        spoken += 0 if comments.intersection(around) else size
        for aside in around:
            sizes[aside] += size
    total = spoken or total
    stays = {a for a, size in sizes.items() if 2 * size > total and size >= min(LONG_TEXT, total) and not (spoken and a in comments)}
    return [block for block, around in zip(blocks, asides) if stays.issuperset(around)]


def _path_step(tag: str, attributes: str) -> str:
    """The tag with its classes, without numbers."""
    classes = next((m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes) if m[1].lower() == "class"), "")
    return ".".join([tag, *sorted({re.sub(r"\d+", "", c) for c in classes.split()} - {""})])


def page_blocks(page: str) -> list[Block]:
    """Blocks of text outside menus and the like, in page order.  Unclosed and
    misplaced tags are read the way browsers do in the common cases."""
    blocks, stack, parts = [], [_Element("", (), False)], []
    asides, comments, n_asides = [], set(), 0
    links = linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not stack[-1].left_out:
            blocks.append(Block(text, linked, stack[-1].paths, stack[-1].tag))
            asides.append(stack[-1].asides)
        parts.clear()
        linked = 0

    def close(place: int) -> None:
        flush()
        del stack[place:]

    while True:
        match = _TAG.search(page, at)
        text = page[at:match.start() if match else len(page)]
        if text and not stack[-1].left_out:
            parts.append(text)
            linked += len(text) if links else 0
        if not match:
            flush()
            return _without_asides(blocks, asides, comments)
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            if tag == "a":
                links = max(0, links - 1)
            elif tag in BLOCKS or tag in CONTAINERS:
                place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                close(place) if place else flush()
            elif tag == "th":
                parts.append(" ")
            continue
        attributes = match[3] or ""
        if tag in RAW:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "a":
            links = 1
        elif tag in ("br", "td", "th", "img"):
            parts.append(" ")
        if tag not in BLOCKS and tag not in CONTAINERS:
            continue
        if tag in CLOSES:
            place = len(stack) - 1
            while place and stack[place].tag not in CONTAINERS and stack[place].tag not in ("ul", "ol", "table"):
                if stack[place].tag in CLOSES[tag]:
                    close(place)
                    break
                place -= 1
        if tag in BLOCKS:
            flush()
            links = 0
            while stack[-1].tag == "p" or stack[-1].tag == "head" and tag == "body":
                stack.pop()
        if tag in VOID or attributes.endswith("/"):
            continue
        top = stack[-1]
        left_out, against = _left_out(tag, attributes, any(re.search(r"(?:^|>)(?:article|main)\b[^>]*$", p) for p in top.paths))
        around = top.asides
        if against:
            n_asides += 1
            around = (*around, n_asides)
            if against & COMMENT_WORDS:
                comments.add(n_asides)
        paths = top.paths
        if tag in CONTAINERS:
            paths = (*paths, (paths[-1] + ">" if paths else "") + _path_step(tag, attributes))
        stack.append(_Element(tag, paths, top.left_out or left_out, around))


def best_path(blocks: list[Block]) -> str | None:
    """Path of the container that holds the most running text."""
    scores: dict[str, float] = defaultdict(float)
    for block in blocks:
        value = max(0, len(block.text) - 2 * block.linked) + 1
        for path in reversed(block.paths):
            scores[path] += value
            value *= OUTWARD
    weight = lambda path: TAG_WEIGHT.get(path.rpartition(">")[2].partition(".")[0], 1.0)
    return max(scores, key=lambda path: (scores[path] * weight(path), path), default=None)


def _belongs(block: Block) -> bool:
    """Whether a block beside the main container is a heading or running text."""
    return re.fullmatch("h[1-6]", block.tag) is not None or 2 * block.linked < len(block.text) and not _RIGHTS.search(block.text)


def _with_surroundings(blocks: list[Block], path: str) -> list[Block]:
    """Blocks inside ``path``, and what the containers further out add before,
    between and after them, each as far out as it is headings and running text
    only.  Titles and opening paragraphs often stand outside the container of
    the long text."""
    inside = [i for i, block in enumerate(blocks) if path in block.paths]
    if not inside:
        return []
    taken, closed = set(inside), set()
    side = lambda i: (i > inside[0]) + (i > inside[-1])
    around = blocks[inside[0]].paths
    for outer in reversed(around[:around.index(path)]):
        added = [i for i, block in enumerate(blocks) if i not in taken and outer in block.paths]
        closed.update(side(i) for i in added if not _belongs(blocks[i]))
        taken.update(i for i in added if side(i) not in closed)
    return [blocks[i] for i in sorted(taken)]


def main_text(page: str, path: str | None) -> str:
    """Blocks inside ``path``, or inside the page's own best container if it
    has none of that path, and the headings and running text around them, one
    to a line."""
    blocks = page_blocks(page)
    found = _with_surroundings(blocks, path) if path else []
    if not found:
        own = best_path(blocks)
        found = blocks if own is None else _with_surroundings(blocks, own)
    return "\n".join(block.text for block in found)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: id, url, ``text`` and its characters ``n_chars``.

    Null and empty pages give an empty text.  Pages without a host in their
    url have no consensus and use their own best container.  Repeated rows are
    kept and vote like others; other columns are not read.  Votes are counted
    in each task first, so a host with very many pages is no burden.
    """
    host = F.nullif(F.regexp_extract(F.lower(F.col(url_col)), r"^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit(""))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                          F.coalesce(F.col(html_col), F.lit("")).alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_path(page_blocks(page.as_py())) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    votes = (source.where("host is not null").select("host", "html").mapInArrow(vote, "host string, path string")
             .where("path is not null").groupBy("host", "path").agg(F.count("*").alias("n")))
    winners = materialise(votes.groupBy("host").agg(F.max(F.struct("n", "path")).alias("won"))
                          .select("host", F.col("won.path").alias("path")), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), path.as_py()) for page, path in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                ["id", "url", "text", "n_chars"])

    id_type = source.schema["id"].dataType.simpleString()
    found = (source.join(winners, "host", "left").select("id", "url", "html", "path")
             .mapInArrow(extract, f"id {id_type}, url string, text string, n_chars bigint"))
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "n_chars")
