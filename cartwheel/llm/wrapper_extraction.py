"""Main text of web pages by wrapper induction.

Pages of one host are aligned with each other by simple tree matching: two
nodes match when their labels agree, and their children are aligned in order
so that most nodes match.  What stays the same on all pages is the host's
template; where pages differ, there is a slot.  A page's main text is the
region around its slots, without menus, adverts and other parts whose purpose
their markup states.  Blocks and lines that stay the same on all pages belong to the
template and go too, unless markup names the region as the content.

Templates are folded together page by page inside each partition, then
partition by partition for each host, so a host with a third of all pages is
learned in parallel and every page takes part.
"""

import pickle
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.url_models import url_host
from cartwheel.sinks import materialize

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
#: Start tags that end an open element of the second set, unless one of the third set lies between.
IMPLIED_ENDS = (
    (BLOCKS - {"li", "dd", "dt", "td", "th", "tr", "tbody", "thead", "tfoot", "caption"} | {"nav", "footer", "aside", "form"}, {"p"}, frozenset({"td", "th", "button"})),
    ({"li"}, {"li"}, frozenset({"ul", "ol", "menu"})),
    ({"dd", "dt"}, {"dd", "dt"}, frozenset({"dl"})),
    ({"td", "th"}, {"td", "th"}, frozenset({"tr", "table"})),
    ({"tr", "tbody", "tfoot", "thead"}, {"tr"}, frozenset({"table"})),
)
HIDDEN_TAGS = frozenset("head script style noscript template iframe object svg nav aside footer form button select textarea dialog menu canvas audio video".split())
HIDDEN_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
#: Words in a class or id that state a purpose other than content.
HIDDEN_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo promoted promotion "
    "recommended related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_TAGS = frozenset({"article", "main"})
#: Whole class names and ids that state that an element holds the content.
CONTENT_NAMES = frozenset("article content entry main post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A form around one of these holds the page, as some web frameworks write it.
PAGE_TAGS = CONTENT_TAGS | {"h1"}
REGION_TAGS = CONTENT_TAGS | {"body", "div", "section", "td"}

#: Elements nested deeper than this are compared by their tag only.
MAX_DEPTH = 250

TEMPLATE_DDL = "host string, template binary"


class Element:
    """An element of a page; ``children`` holds elements and strings."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict):
        self.tag, self.attributes, self.children = tag, attributes, []

    def words(self) -> set[str]:
        names = f"{self.attributes.get('class') or ''} {self.attributes.get('id') or ''}"
        return set(re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()))

    def names(self) -> set[str]:
        """Whole class names and the id; a heading's id repeats its text and names no purpose."""
        classes = (self.attributes.get("class") or "").lower().split()
        return {*classes, "" if self.tag in HEADINGS else (self.attributes.get("id") or "").strip().lower()}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#page", {})
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        for starts, ends, bounds in IMPLIED_ENDS:
            if tag in starts:
                for at in range(len(self.open) - 1, 0, -1):
                    if self.open[at].tag in ends:
                        del self.open[at:]
                        break
                    if self.open[at].tag in bounds:
                        break
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                break

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_page(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _holds(element: Element, tags: frozenset) -> bool:
    waiting = [element]
    while waiting:
        for child in waiting.pop().children:
            if isinstance(child, Element):
                if child.tag in tags:
                    return True
                waiting.append(child)
    return False


def is_hidden(element: Element, in_content: bool) -> bool:
    """Whether the markup says that the element is no content.

    A header inside the article is its title, and a wrapper named after a menu
    or sidebar next to the article still holds the article.  Inside the article
    only whole names count: ids made from headings hold any word.
    """
    attributes = element.attributes
    if element.tag in HIDDEN_TAGS:
        return in_content or element.tag != "form" or not _holds(element, PAGE_TAGS)
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style") or ""):
        return True
    if element.tag in CONTENT_TAGS or element.tag in ("html", "body"):
        return bool(element.tag == "article" and in_content and element.names() & HIDDEN_WORDS)
    names = element.names() if in_content or element.tag in HEADINGS else element.words()
    named = element.tag == "header" or (attributes.get("role") or "").lower() in HIDDEN_ROLES or names & HIDDEN_WORDS
    if not named or (in_content and (element.tag == "header" or "header" in element.words())):
        return False
    return not _holds(element, CONTENT_TAGS)


def is_recurring_part(element: Element, node: tuple | None) -> bool:
    """Whether an element inside the article has a class with a word for another purpose, and all pages of the host have it.

    A class such as ``share-price`` on one page only names what the text is about.
    """
    classes = Element(element.tag, {"class": element.attributes.get("class")}).words()
    return node is not None and element.tag not in HEADINGS and "header" not in classes and bool(classes & HIDDEN_WORDS) and not _holds(element, CONTENT_TAGS)


def content_hashes(page: Element) -> dict[int, int]:
    """A hash of all text and tags in each element, by the element's ``id()``."""
    elements, found = [page], {}
    for element in elements:
        elements.extend(child for child in element.children if isinstance(child, Element))
    for element in reversed(elements):
        found[id(element)] = _joint_hash([] if element.tag in HIDDEN_TAGS else element.children, found, element.tag)
    return found


def _joint_hash(children: list, hashes: dict[int, int], tag: str = "") -> int:
    inside = "".join(child if isinstance(child, str) else f"<{hashes[id(child)]}>" for child in children)
    return xxhash.xxh3_64_intdigest(f"{tag}>{' '.join(inside.split())}")


def parts(element: Element, hashes: dict[int, int]) -> list[tuple[int, range]]:
    """Hash and positions of each block in the element and of each line between them.

    An element without blocks is a line of text itself and has no parts.
    """
    block = [isinstance(child, Element) and child.tag in BLOCKS for child in element.children]
    if not any(block):
        return []
    runs = [list(run) for _, run in groupby(range(len(block)), key=lambda at: at if block[at] else -1)]
    return [(_joint_hash(element.children[run[0] : run[-1] + 1], hashes), range(run[0], run[-1] + 1)) for run in runs]


# --- templates: (label, text hash, slot?, children, hashes of the parts that all pages have) ---


def page_template(page: Element) -> tuple:
    """The template of a single page; its root also holds the hash of the whole page."""
    hashes = content_hashes(page)
    label, text, slot, children, same = _skeleton(page, hashes)
    return label, text, slot, children, same | {hashes[id(page)]}


def _label(element: Element) -> str:
    return element.tag + "".join(f".{word}" for word in sorted(element.words()) if word)


def _skeleton(element: Element, hashes: dict[int, int], depth: int = 0, in_content: bool = False) -> tuple:
    """The element as a template; a run of equal siblings counts as one repeated node."""
    in_content = in_content or element.tag in CONTENT_TAGS
    text = xxhash.xxh3_64_intdigest(" ".join(" ".join(c for c in element.children if isinstance(c, str)).split()))
    children = []
    for child in element.children:
        if isinstance(child, Element) and child.tag not in ("script", "style", "head"):
            made = _skeleton(child, hashes, depth + 1, in_content) if depth < MAX_DEPTH else (child.tag, 0, True, (), frozenset())
            if children and children[-1][0] == made[0]:
                before = children[-1]
                children[-1] = (made[0], hash_pair(_text_of(before), _text_of(made)), before[2] or made[2], (), before[4] | made[4])
            else:
                children.append(made)
    same = frozenset() if in_content else frozenset(part for part, _ in parts(element, hashes))
    return _label(element), text, False, tuple(children), same


def hash_pair(left: int, right: int) -> int:
    return (left * 0x9E3779B97F4A7C15 + right + 1) & 0xFFFFFFFFFFFFFFFF


def _text_of(node: tuple) -> int:
    """A hash of all text in a template node."""
    total = node[1]
    for child in node[3]:
        total = hash_pair(total, _text_of(child))
    return total


def match_children(left: tuple, right: tuple) -> list[tuple[int, int]]:
    """Positions of the children aligned by simple tree matching: in order, with most nodes matched.

    Children that agree from either end are matched first, so only what differs
    in between is compared each with each.
    """
    start, ends = 0, (len(left), len(right))
    while start < min(ends) and left[start][0] == right[start][0]:
        start += 1
    while min(ends) > start and left[ends[0] - 1][0] == right[ends[1] - 1][0]:
        ends = ends[0] - 1, ends[1] - 1
    middle = _match_each(left[start : ends[0]], right[start : ends[1]])
    tail = zip(range(ends[0], len(left)), range(ends[1], len(right)))
    return [(at, at) for at in range(start)] + [(i + start, j + start) for i, j in middle] + list(tail)


def _match_each(left: tuple, right: tuple) -> list[tuple[int, int]]:
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    weight = {}
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            weight[i, j] = matched_nodes(a, b)
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weight[i, j])
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def matched_nodes(left: tuple, right: tuple) -> int:
    """Size of the largest matching of two trees whose roots have to match."""
    if left[0] != right[0]:
        return 0
    if not left[3] or not right[3]:
        return 1
    if [c[0] for c in left[3]] == [c[0] for c in right[3]]:
        return 1 + sum(matched_nodes(a, b) for a, b in zip(left[3], right[3]))
    return 1 + sum(matched_nodes(left[3][i], right[3][j]) for i, j in match_children(left[3], right[3]))


def merge(left: tuple, right: tuple) -> tuple:
    """The common template of two templates with the same label; differing text or children make a slot."""
    if [c[0] for c in left[3]] == [c[0] for c in right[3]]:
        pairs = [(at, at) for at in range(len(left[3]))]
    else:
        pairs = match_children(left[3], right[3])
    slot = left[2] or right[2] or left[1] != right[1] or len(pairs) < max(len(left[3]), len(right[3]))
    return left[0], left[1], slot, tuple(merge(left[3][i], right[3][j]) for i, j in pairs), left[4] & right[4]


def _learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    templates = {}
    for batch in batches:
        for host, html in zip(batch["host"], batch["html"]):
            page = page_template(parse_page(html))
            templates[host] = merge(templates[host], page) if host in templates else page
        if len(templates) > 5_000:
            yield pd.DataFrame({"host": list(templates), "template": [pickle.dumps(t) for t in templates.values()]})
            templates = {}
    if templates:
        yield pd.DataFrame({"host": list(templates), "template": [pickle.dumps(t) for t in templates.values()]})


def _merged(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    template = None
    for batch in batches:
        for packed in batch["template"]:
            other = pickle.loads(packed)
            template = other if template is None else merge(template, other)
    yield pd.DataFrame({"host": [key[0]], "template": [pickle.dumps(template)]})


# --- extraction ---


def _aligned(element: Element, node: tuple | None) -> dict[int, tuple]:
    """The template node of each child element that has one, by the child's position; a run of equal siblings shares one."""
    nodes, reached, found = node[3] if node else (), 0, {}
    for at, child in enumerate(element.children if nodes else ()):
        if isinstance(child, Element):
            label = _label(child)
            match = next((i for i in (*range(reached, len(nodes)), *range(reached)) if nodes[i][0] == label), None)
            if match is not None:
                reached, found[at] = match, nodes[match]
    return found


def _slot_regions(page: Element, template: tuple) -> dict[int, tuple[Element, tuple | None]]:
    """The regions that hold a slot, with their template nodes: the article or main part around it, else the nearest section."""
    found, waiting = {}, [(page, template, (page, template), False)]
    while waiting:
        element, node, region, in_content = waiting.pop()
        if element.tag in CONTENT_TAGS or (element.tag in REGION_TAGS and not in_content):
            region = element, node
        in_content = in_content or element.tag in CONTENT_TAGS
        if node is None or node[2]:
            if any(child.strip() for child in element.children if isinstance(child, str)) or in_content:
                found[id(region[0])] = region
        nodes = _aligned(element, node)
        for at, child in enumerate(element.children):
            if isinstance(child, Element) and not is_hidden(child, in_content):
                waiting.append((child, nodes.get(at), region, in_content))
    return found


def _blocks(region: Element, template: tuple | None, hashes: dict[int, int]) -> list[list[str]]:
    """The pieces of the region's text, in a new list from each block's edge on, without what the template holds."""
    lines, waiting = [[]], [(region, template, False, False)]
    while waiting:
        element, node, in_content, named = waiting.pop()
        if element is None:
            lines.append([])
            continue
        if isinstance(element, str):
            lines[-1].append(element)
            continue
        in_content = in_content or element.tag in CONTENT_TAGS
        # What stays the same in a part that is named as the content belongs to it.
        named = named or in_content or bool(element.names() & CONTENT_NAMES)
        same = {at for part, places in parts(element, hashes) if part in node[4] for at in places} if node and node[4] and not named else ()
        nodes, inside = _aligned(element, node), []
        for at, child in enumerate(element.children):
            if isinstance(child, str) or child.tag == "br":
                if at not in same:
                    inside.append((child if isinstance(child, str) else " ", None, in_content, named))
                continue
            edge = [(None, None, in_content, named)] if child.tag in BLOCKS else []
            gone = at in same or is_hidden(child, in_content) or (in_content and is_recurring_part(child, nodes.get(at)))
            inside += edge if gone else [*edge, (child, nodes.get(at), in_content, named), *edge]
        waiting.extend(reversed(inside))
    return lines


def main_text(html: str | None, template: tuple | None) -> str:
    """The page's main text: one line per block.

    Regions that hold a slot of the template are content.  Where a page has
    none, as on a host with one page or only copies of it, everything whose
    markup doesn't say otherwise is.
    """
    page = parse_page(html)
    found = _slot_regions(page, template) if template is not None else {}
    regions = [region for region, _ in found.values()]
    if any(region.tag in CONTENT_TAGS for region in regions):
        regions = [region for region in regions if region.tag in CONTENT_TAGS]
    else:
        # An article that is the same on all pages is content all the same.
        regions = _content_roots(page) or regions or [page]
    hashes = content_hashes(page)
    # Where all pages are copies of one, nothing tells the template from the content.
    if hashes.get(id(page)) in (template[4] if template else ()):
        found = {}
    chosen, lines = {id(region) for region in regions}, []
    for region in _outermost(page, chosen):
        lines += _blocks(region, found.get(id(region), (region, None))[1], hashes)
    texts = (" ".join("".join(line).split()) for line in lines)
    return "\n".join(text for text in texts if text)


def _content_roots(page: Element) -> list[Element]:
    found, waiting = [], [page]
    while waiting:
        element = waiting.pop()
        if element.tag in CONTENT_TAGS:
            found.append(element)
        else:
            waiting.extend(child for child in reversed(element.children) if isinstance(child, Element) and not is_hidden(child, False))
    return found


def _outermost(element: Element, chosen: set[int]) -> Iterator[Element]:
    """The chosen elements in page order, without those inside another."""
    waiting = [element]
    while waiting:
        element = waiting.pop()
        if id(element) in chosen:
            yield element
        else:
            waiting.extend(child for child in reversed(element.children) if isinstance(child, Element))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template`` learned from all rows of ``pages(host, html)``."""
    partial = pages.mapInPandas(_learned, TEMPLATE_DDL)
    return materialize(partial.groupBy("host").applyInPandas(_merged, TEMPLATE_DDL), "host_templates")


def extracted_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: ``id_col, url_col, text``.

    A null or empty page has an empty text and no part in its host's template.  Pages without a usable URL share
    one template, under the empty host.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), url_host(F.col(url_col)).alias("host"))
    templates = host_templates(rows.where(r"html rlike '\\S'").select("host", "html"))

    def texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = {}
        for htmls, packed in batches:
            found = []
            for html, template in zip(htmls, packed):
                if template is not None and template not in known:
                    if len(known) > 1_000:
                        known.clear()
                    known[template] = pickle.loads(template)
                found.append(main_text(html, known.get(template)))
            yield pd.Series(found, dtype=object)

    extract = F.pandas_udf(texts, "string")
    return rows.join(templates, "host", "left").select(F.col("id").alias(id_col), F.col("url").alias(url_col), extract("html", "template").alias("text"))
