"""Main text of web pages by scoring the element tree.

Each paragraph earns points for its length and its commas. It passes them to
the element around it and, halved at each step, to the two elements above. An
element's points are discounted by its link density, the share of its text that
is linked. The best element is the article, or the whole article or main element
that it lies in. Neighbours of it that score nearly as well, or are long paragraphs
almost without links, belong to it. Outside article and main elements, so do the
headings before and between these, and other blocks there with few links.

Left out wherever they stand: scripts, styles and other elements that hold no
prose, and menus, headers, footers, sidebars, notices, adverts and reader comments,
known by their element, role or class names; but no heading of an article goes by its
class. Forms are left out unless they hold the page or far more prose than fields. A
header stays in an article, and where there is none if it has the headline.

Defined results: a null or empty page, or one without prose, has an empty text;
of elements with equal points the first on the page wins; unclosed and stray
tags are tolerated; repeated pages give repeated rows; other columns are
ignored. Space is spent in proportion to the page, whatever its nesting.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratewise.llm.tables import read_table

# Elements whose content is never prose of the article.
SKIPPED = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video map nav footer aside "
    "button select textarea input menu dialog".split()
)
# Elements whose content is not markup and ends only at their own end tag.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What a form holds only if it is wrapped around a page, and the prose that one
# without these must have for each field.
OF_PAGES = frozenset("article main header nav footer h1".split())
PROSE_PER_FIELD = 200
BLOCKS = frozenset(
    "html head body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address header footer nav aside form fieldset details summary hgroup center".split()
)
FIELDS = frozenset("input select textarea button".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that end where another of their kind begins, and where the search stops.
SELF_ENDING = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))""", re.DOTALL
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""\shidden(?:[\s=>/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|masthead|footer|contentinfo|"
    r"sidebar|complementary|aside|widget|comments?|disqus|replies|respond|cookies?|consent|gdpr|notice|popup|modal|overlay|"
    r"newsletter|subscribe|signup|login|share|sharing|social|related|recommended|pagination|pager|search|toolbar)(?:[\s_-]|\d*$)",
    re.IGNORECASE,
)
PROSE = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text)(?:[\s_-]|$)", re.IGNORECASE)

COMMAS = ",،、，;"
PARAGRAPHS = frozenset("p pre blockquote td li dd div section article main body figcaption".split())


class Element:
    __slots__ = ("tag", "parent", "skipped", "parts", "own", "linked", "points", "order", "size", "size_linked", "fields")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, order: int):
        self.tag, self.parent, self.skipped, self.order = tag, parent, skipped, order
        self.parts: list[str | Element] = []
        self.own = self.linked = self.size = self.size_linked = self.fields = 0
        self.points = 0.0


def _is_beside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element stands beside the article."""
    if tag in SKIPPED:
        return True
    if len(attributes) < 5 or tag in ("html", "body", "article", "main", "header"):
        return False
    if tag in HEADINGS and in_article:
        return bool(HIDDEN.search(attributes))
    names = " ".join(next(filter(None, m), "") for m in NAMES.findall(attributes))
    return bool(names and BESIDE.search(names) and not PROSE.search(names)) or bool(HIDDEN.search(attributes))


def parse(page: str) -> list[Element]:
    """All block elements in page order, with their text; the first is the root."""
    root = Element("#page", None, False, 0)
    elements, here, links, at = [root], root, 0, 0
    # How many elements of each kind are open, so that stray tags need no search.
    open_tags: Counter[str] = Counter()
    length = len(page)

    def add(text: str) -> None:
        if not here.skipped and text:
            here.parts.append(text)
            size = len(text)
            here.own += size
            if links:
                here.linked += size

    def close(element: Element) -> Element:
        """End ``element`` and all inside it that is open; what is around it is next."""
        ended = here
        while ended is not element:
            open_tags[ended.tag] -= 1
            ended = ended.parent
        open_tags[element.tag] -= 1
        return element.parent

    while at < length:
        found = TAG.search(page, at)
        if found is None:
            add(page[at:])
            break
        add(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag == "a":
                links = max(0, links - 1)
            elif tag in BLOCKS or tag in SKIPPED:
                if open_tags[tag]:
                    target = here
                    while target.tag != tag:
                        target = target.parent
                    here, links = close(target), 0
                add(" ")
            continue
        if tag == "a":
            links = 1
        elif tag == "br" or tag == "hr":
            add(" ")
        elif tag in BLOCKS or tag in SKIPPED:
            if tag in BLOCKS and here.tag == "p" or tag in HEADINGS and here.tag in HEADINGS:
                here, links = close(here), 0
            elif tag in SELF_ENDING and any(open_tags[t] for t in SELF_ENDING[tag][0]):
                ended, within = SELF_ENDING[tag]
                target = here
                while target.tag not in ended and target.tag not in within:
                    target = target.parent
                if target.tag in ended:
                    here, links = close(target), 0
            if tag in FIELDS and "hidden" not in found[3]:
                here.fields += 1
            if tag in EMPTY:
                continue
            skipped = here.skipped or _is_beside(tag, found[3], open_tags["article"] + open_tags["main"] > 0)
            element = Element(tag, here, skipped, len(elements))
            here.parts.append(element)
            elements.append(element)
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else length
            else:
                here = element
                open_tags[tag] += 1
    return elements


def _leave_out(elements: list[Element]) -> None:
    """Skip the forms and headers that don't belong to an article, with all inside."""
    text, fields, of_page = ([0] * len(elements) for _ in range(3))
    for e in reversed(elements):
        text[e.order] += e.own
        fields[e.order] += e.fields
        if e.parent is not None:
            up = e.parent.order
            text[up] += text[e.order]
            fields[up] += fields[e.order]
            of_page[up] += of_page[e.order] + (e.tag in OF_PAGES)
    has_article = any(e.tag in ("article", "main") and not e.skipped for e in elements)
    # The last header before the first paragraph has the headline if no other heading follows it.
    headline, inside = None, set()
    for e in elements if not has_article else ():
        if e.skipped:
            continue
        if e.tag == "header" or e.parent is not None and e.parent.order in inside:
            inside.add(e.order)
            if e.tag == "header":
                headline = None
            elif e.tag in HEADINGS:
                headline = e
        elif e.tag in ("h1", "h2"):
            headline = None
        elif e.tag == "p":
            break
    kept = set()
    while headline is not None:
        kept.add(headline.order)
        headline = headline.parent
    in_article = set()
    for e in elements[1:]:
        up = e.parent
        if e.tag in ("article", "main") or up.order in in_article:
            in_article.add(e.order)
        if up.skipped:
            e.skipped = True
        elif e.tag == "form":
            e.skipped = not of_page[e.order] and text[e.order] < PROSE_PER_FIELD * (1 + fields[e.order])
        elif e.tag == "header":
            e.skipped = e.skipped or e.order not in in_article and e.order not in kept
        if e.skipped:
            e.own = e.linked = 0


def _score(elements: list[Element]) -> None:
    for element in reversed(elements):
        element.size += element.own
        element.size_linked += element.linked
        if element.parent is not None:
            element.parent.size += element.size
            element.parent.size_linked += element.size_linked
        if element.skipped or element.tag not in PARAGRAPHS:
            continue
        own = [p for p in element.parts if isinstance(p, str)]
        length = sum(len(p.strip()) for p in own)
        if not length:
            continue
        commas = sum(p.count(c) for p in own for c in COMMAS)
        points = (1 + commas + min(length / 100, 5)) * (1 - element.linked / element.own)
        holder, share = element.parent if element.tag in ("p", "pre", "blockquote") else element, 1.0
        for _ in range(3):
            if holder is None:
                break
            holder.points += points * share
            holder, share = holder.parent, share / 2
    for element in elements:
        if element.tag in ("article", "main"):
            element.points += 10
            element.points *= 1.5
        if element.size:
            element.points *= 1 - element.size_linked / element.size


def _text(element: Element) -> str:
    """Text of an element, blocks set apart by white space, without what is skipped."""
    out: list[str] = []
    stack: list[str | Element] = [element]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.skipped:
            out.append(" ")
            stack.append(" ")
            stack.extend(reversed(part.parts))
    return "".join(out)


def _article(best: Element) -> list[Element]:
    """The elements that make up the article around its best element."""
    around = [best]
    while around[-1].parent is not None:
        around.append(around[-1].parent)
    # The outermost article; a main element may hold several, so it counts only without one.
    marked = [e for tag in ("main", "article") for e in around if e.tag == tag]
    if marked:
        best = marked[-1]
    if best.parent is None:
        return [best]
    chosen: list[Element] = []
    between: list[Element] = []
    for part in best.parent.parts:
        if isinstance(part, str) or part.skipped:
            continue
        links = part.size_linked / part.size if part.size else 1.0
        long_paragraph = part.tag in ("p", "pre", "blockquote") and part.size > 80 and links < 0.25
        if part is best or part.points >= max(5, best.points / 4) or long_paragraph:
            chosen += [*between, part]
            between = []
        elif not marked and (part.tag in HEADINGS or links < 0.25):
            between.append(part)
    return chosen


def main_text(page: str | None) -> str:
    """The article of a page as one line: blocks in page order, joined by a space."""
    if not page:
        return ""
    elements = parse(page)
    _leave_out(elements)
    _score(elements)
    candidates = [e for e in elements if not e.skipped and e.size]
    if not candidates:
        return ""
    best = max(candidates, key=lambda e: (e.points, -e.order))
    text = " ".join(map(_text, _article(best)))
    return " ".join((html.unescape(text) if "&" in text else text).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id LONG, url STRING, text STRING, n_chars LONG"
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(read_table(spark, base_dir, "pages", "page_id", "url", "html"))
