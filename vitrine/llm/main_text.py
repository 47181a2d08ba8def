"""Extract the main text of web pages by tag-path ratios.

Blocks of text that share a path of tags from the root play the same part in a
page: paragraphs of the article hold long text with punctuation, menu entries
short linked text. Text length and punctuation are averaged per path, smoothed
over neighbouring blocks, fused into one score and compared with a threshold.
The container of a path that passes is the article, and all its blocks belong to
it, however short they are or however many links they hold.
Containers that name themselves as navigation, forms, adverts or comments don't
count, unless they hold most of the page: then the name speaks of its layout.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
SKIPPED = frozenset("nav header footer aside form button select option noscript template iframe svg canvas object dialog menu head".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title xmp".split())
#: Elements that never hold text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; every other element begins a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Words in a class, id or role that mark a container as something other than the article.
MARKS = frozenset(
    "ad ads advert advertisement sponsored promo banner cookie cookies consent notice notification alert popup modal newsletter subscribe "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar widget footer masthead toolbar share sharing social related comment comments "
    "disqus reply replies respond search login signup".split()
)
#: Elements whose names say how the page looks, never that it isn't the article.
UNMARKED = frozenset("html body main article".split())
#: Marks of discussions, which are often longer than the article they follow.
DISCUSSION = frozenset("comment comments disqus reply replies respond".split())
#: A marked container with a larger share of the page's text than this counts as any other; the second is for discussions.
MOST, MOST_DISCUSSED = 0.5, 0.9
#: Elements whose id can mark them. Other ids, and those inside an article, are places to link to, made from headings such as "Search".
ID_MARKED = frozenset("div ul table td".split())
#: Elements that structure text within a container.
FLOW = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre address figure figcaption details summary a".split())
#: Share of the page's mean score that a block must reach, and the weights of a block and its neighbours.
THRESHOLD, OWN, NEXT = 0.1, 0.6, 0.2

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|[^<]+|<", re.DOTALL
)
_NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_MAIN = re.compile(r"(?<![\w-])role\s*=\s*[\"']?main\b", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


def _mark(name: str, attributes: str, inside: bool) -> float:
    """The share of the page's text up to which the names of an element exclude it; 0 without a mark.

    ``inside`` tells whether the element is part of what the page calls its article.
    """
    if name in UNMARKED or not attributes or "=" not in attributes:
        return 0.0
    found = [(kind.lower(), "".join(values).lower()) for kind, *values in _NAMED.findall(attributes)]
    names = " ".join(value for kind, value in found if kind != "id")
    marks = MARKS.intersection(re.split(r"[^a-z]+", names))
    if name in ID_MARKED:
        ids = re.split(r"[^a-z]+", " ".join(value for kind, value in found if kind == "id"))
        marks |= (DISCUSSION if inside else MARKS).intersection(ids)
    if marks and marks <= DISCUSSION:
        return MOST_DISCUSSED
    return MOST if marks or "hidden" in names.split() else 0.0


def _plain(parts: list[str]) -> str:
    return " ".join(html.unescape("".join(parts)).split()) if parts else ""


def _blocks(page: str, elements: list[tuple[int, str, float]]) -> Iterator[tuple[str, str, int, int]]:
    """The path, text, characters of linked text and element of every block outside skipped elements, in page order.

    Adds (parent, name, mark) of each element to ``elements``, whose first entry stands for the page.
    """
    open_tags: list[tuple[str, bool, int]] = []  # name, whether text below it is skipped, place in elements
    element, articles = 0, set()
    path, parts, links, at = "", [], [], 0
    while at < len(page):
        token = _TOKEN.match(page, at)
        at = token.end()
        closing, name, attributes = token[1], token[2], token[3]
        if name is None:
            if token[0][:1] != "<" or token[0] == "<":
                if not (open_tags and open_tags[-1][1]):
                    parts.append(token[0])
                    if any(t == "a" for t, _, _ in open_tags):
                        links.append(token[0])
            continue
        name = name.lower()
        if name in INLINE and name != "a":
            if name == "br":
                parts.append(" ")
            continue
        if name not in INLINE and parts:
            yield path, _plain(parts), len(_plain(links)), element
            parts, links = [], []
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if depth is not None:
                del open_tags[depth:]
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name not in INLINE:
                # A block ends an open paragraph, and an entry ends the one before it.
                ends = {"p", name} if name in ("li", "dt", "dd", "tr", "td", "th") else {"p"}
                depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] in ends), None)
                if depth is not None and not any(t in ("ul", "ol", "table") for t, _, _ in open_tags[depth:]):
                    del open_tags[depth:]
            above = bool(open_tags) and open_tags[-1][1]
            inside = any(t in ("main", "article") or place in articles for t, _, place in open_tags)
            mark = _mark(name, attributes, inside)
            if _MAIN.search(attributes or ""):
                articles.add(len(elements))
            elements.append((open_tags[-1][2] if open_tags else 0, name, mark))
            open_tags.append((name, above or name in SKIPPED or name == "a" and mark > 0, len(elements) - 1))
        if name not in INLINE:
            path = "/".join(t for t, _, _ in open_tags if t != "a")
            element = open_tags[-1][2] if open_tags else 0
    if parts:
        yield path, _plain(parts), len(_plain(links)), element


def _excluded(elements: list[tuple[int, str, float]], blocks: list[tuple[str, str, int, int]]) -> list[bool]:
    """Whether each element lies in a marked container that doesn't hold most of the page's text."""
    held = [0] * len(elements)
    for _, text, linked, element in blocks:
        held[element] += max(0, len(text) - linked)
    for i in range(len(elements) - 1, 0, -1):  # parents come before their children
        held[elements[i][0]] += held[i]
    found = [False]
    for i, (parent, _, mark) in enumerate(elements[1:], 1):
        found.append(found[parent] or mark > 0 and held[i] <= mark * held[0])
    return found


def _containers(elements: list[tuple[int, str, float]]) -> list[int]:
    """The element that holds the text of each element; 0 is the page itself."""
    found = [0]
    for i, (parent, name, _) in enumerate(elements[1:], 1):
        found.append(found[parent] if name in FLOW else 0 if name in ("html", "body") else i)
    return found


def _in_article(elements: list[tuple[int, str, float]], container: list[int], chosen: set[int]) -> list[bool]:
    """Whether each element belongs to a container of the chosen ones.

    The page is a container of what stands directly in it alone, as it holds everything else too.
    """
    articles = {container[i] for i in chosen}
    found = [0 in articles]
    for i, (parent, _, _) in enumerate(elements[1:], 1):
        found.append(container[i] in articles or container[parent] != 0 and found[parent])
    return found


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, parted by empty lines."""
    elements = [(0, "", 0.0)]
    blocks = [b for b in _blocks(page or "", elements) if b[1]]
    excluded = _excluded(elements, blocks)
    blocks = [b for b in blocks if not excluded[b[3]]]
    if not blocks:
        return ""
    totals = defaultdict(lambda: [0, 0, 0])
    for path, text, linked, _ in blocks:
        total = totals[path]
        total[0] += max(0, len(text) - linked)
        total[1] += len(_PUNCTUATION.findall(text)) if linked < len(text) else 0
        total[2] += 1
    ratios = [(totals[path][0] / totals[path][2], totals[path][1] / totals[path][2]) for path, _, _, _ in blocks]
    smooth = lambda i, k: OWN * ratios[i][k] + NEXT * (ratios[max(0, i - 1)][k] + ratios[min(len(ratios) - 1, i + 1)][k])
    scores = [smooth(i, 0) * (1 + smooth(i, 1)) for i in range(len(blocks))]
    for i in range(len(blocks) - 2, -1, -1):  # a heading counts as what it opens
        if re.search(r"/h[1-6]$", blocks[i][0]):
            scores[i] = max(scores[i], scores[i + 1])
    least = THRESHOLD * sum(scores) / len(scores)
    chosen = {at for (_, _, _, at), (length, marks) in zip(blocks, ratios, strict=True) if length > 0 and length * (1 + marks) >= least}
    container = _containers(elements)
    article = _in_article(elements, container, chosen)
    kept = []
    for (path, text, linked, at), score in zip(blocks, scores, strict=True):
        # Directly in the page or outside the article, what is wholly linked is a menu, unless it is a title or its path holds text.
        own = linked < len(text) or at in chosen or path.endswith("h1")
        if article[at] and (own or container[at] != 0) or score >= least and own:
            kept.append(text)
    return "\n\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(page.as_py()) for page in batch["html"]], pa.string())
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page, from the whole of its markup.

    Takes (page_id long, url, html) and any other columns; returns page_id, url
    and text for each row. A page that is null, empty or without an article has
    an empty text. Rows are handled one by one, so repeated rows and null ids
    need no care.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(_extract, "page_id long, url string, text string")
