"""Main text of web pages, located by wrappers inferred from pages of the same host."""

from __future__ import annotations

import html
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.url_filter import url_host
from cardledger.session import scratch_path, ship_package

#: Characters of the pages whose wrappers a task holds before it passes them on.
HELD_CHARS = 1 << 24
#: Longest run of sibling elements that counts as one repeated group.
GROUP = 4

#: Elements whose content is no text of the page.
RAW = "script|style|noscript|template|textarea|select|svg|annotation|iframe|object|canvas|video|audio|title|button"
TOKEN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({RAW})\b(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+>.*?(?:</\1\s*>|\Z)"
    r"|(/?)([a-zA-Z][\w:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|[!?/][^>]*>)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(class|id|role|aria-hidden|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text. They shape no wrapper; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "math menclose mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
#: What an opening element closes if it is still open.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSED_BY_BLOCKS = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
#: Elements, and words of a class, id or role, that mark what surrounds an article.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog head".split())
ASIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "disqus footer menu nav navbar navigation newsletter notice pagination popup promo promoted related search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where or how something is shown, not what it is about: ad-box is an advert, search-algorithms is no search form.
PLACE_WORDS = frozenset(
    "area bar block body bottom box btn button buttons col column container content fixed form global group header icons inner item items left line link links "
    "list main module outer page panel post posts primary right row secondary section site sticky story stories text title top wrap wrapper".split()
)
#: Elements may be this deep; what is deeper becomes part of the last one, as in browsers.
DEEPEST = 256
#: Elements that hold the whole page.
WHOLE = frozenset("page html body".split())
MAIN_WORDS = frozenset("article articlebody content entry main maincontent post story".split())


class Element:
    """An element of a page: its label (tag, classes and id), and its elements and texts in order."""

    __slots__ = ("label", "kids", "aside", "link")

    def __init__(self, label: str, aside: bool, link: bool = False) -> None:
        self.label, self.aside, self.link = label, aside, link
        self.kids: list[Element | str] = []

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """The label of an element and whether it surrounds the article."""
    words, hidden, surrounds = [], False, False
    for name, *values in NAMED.findall(attributes) if attributes.strip(" /") else ():
        value = next(filter(None, values), "").lower()
        if name.lower() in ("hidden", "aria-hidden"):
            hidden |= value != "false"
        else:
            for mark in value.split():
                own = re.findall(r"[a-z]+", mark)
                words += own
                surrounds |= not ASIDE_WORDS.isdisjoint(own) and all(word in ASIDE_WORDS or word in PLACE_WORDS for word in own)
    aside = tag in ASIDE_TAGS or hidden or tag not in ("body", "html", "main") and surrounds
    return ".".join((tag, *sorted(set(words)))), aside


def parse(page: str | None) -> Element:
    """The element tree of a page; unclosed and stray tags are settled as browsers mostly do."""
    root = Element("page", False)
    stack, at, page = [root], 0, page or ""
    # Tags open beyond the deepest level, each with the element that takes its content.
    beyond: list[tuple[str, Element]] = []
    into = root
    for token in TOKEN.finditer(page):
        if token.start() > at:
            into.kids.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                into.kids.append(" ")
            elif tag == "a":
                # Links are kept as marks, to tell lists of links from text.
                into.kids.append("\0" if token[2] else "\1")
            continue
        if token[2]:
            if place := next((i for i in range(len(beyond), 0, -1) if beyond[i - 1][0] == tag), 0):
                del beyond[place - 1 :]
                into = beyond[-1][1] if beyond else stack[-1]
                into.kids.append(Element("#end", False))
            elif place := next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0):
                del stack[place:]
                beyond, into = [], stack[-1]
            continue
        closed = CLOSES.get(tag, set()) | ({"p"} if tag in CLOSED_BY_BLOCKS else set())
        while not beyond and stack[-1].tag in closed:
            stack.pop()
        into = beyond[-1][1] if beyond else stack[-1]
        element = Element(*_label(tag, token[4]))
        into.kids.append(element)
        if tag in VOID:
            continue
        if len(stack) < DEEPEST:
            stack.append(element)
            into = element
        else:
            into = element if element.aside and not into.aside else into
            beyond.append((tag, into))
    if at < len(page):
        into.kids.append(page[at:])
    return root


def _blocks(element: Element, inside: bool) -> Iterator[str]:
    """Texts between block boundaries; surroundings of the article are left out."""
    held: list[str] = []
    for kid in element.kids:
        if isinstance(kid, str):
            held.append(kid)
            continue
        yield "".join(held)
        held = []
        if not kid.aside and (inside or kid.tag != "header"):
            yield from _blocks(kid, inside)
    yield "".join(held)


def block_text(elements: list[Element]) -> str:
    """The blocks of some elements, each with single spaces, joined by line breaks; a header of the whole page is left out."""
    blocks = (b for e in elements for b in _blocks(e, e.tag not in WHOLE))
    found = (" ".join(html.unescape(b.replace("\0", "").replace("\1", "")).split()) for b in blocks)
    return "\n".join(filter(None, found))


@dataclass
class Wrapper:
    """A node of a union-free regular expression over a host's pages."""

    label: str
    kids: list[Wrapper] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    aside: bool = False
    text: str | None = None
    chars: int = 0
    linked: int = 0

    def __str__(self) -> str:
        own = "#text" if self.label == "#" and self.text is None else self.text if self.label == "#" else self.label
        inner = f"({' '.join(map(str, self.kids))})" if self.kids else ""
        return f"{own}{inner}{'*' if self.optional and self.repeated else '+' if self.repeated else '?' if self.optional else ''}"


def _merge(a: Wrapper, b: Wrapper) -> Wrapper:
    """One node for two of the same label: texts that differ become a slot, the contents are aligned."""
    return Wrapper(
        a.label, _align(a.kids, b.kids), a.optional or b.optional, a.repeated or b.repeated, a.aside and b.aside,
        a.text if a.text == b.text else None, a.chars + b.chars, a.linked + b.linked,
    )


def _fold(kids: list[Wrapper]) -> list[Wrapper]:
    """Join groups of siblings that follow their like into one repeated group."""
    for size in range(1, GROUP + 1):
        done: list[Wrapper] = []
        for kid in kids:
            done.append(kid)
            last, before = done[-size:], done[-2 * size : -size]
            if len(before) == size and [k.label for k in last] == [k.label for k in before]:
                done[-2 * size :] = [_merge(a, b) for a, b in zip(before, last, strict=True)]
                for group in done[-size:]:
                    group.repeated = True
        kids = done
    return kids


def _align(a: list[Wrapper], b: list[Wrapper]) -> list[Wrapper]:
    """Align two sequences by their labels; what only one of them has becomes optional."""
    if [k.label for k in a] == [k.label for k in b]:
        return [_merge(x, y) for x, y in zip(a, b, strict=True)]
    joined: list[Wrapper] = []
    for kind, i, j, k, m in SequenceMatcher(None, [x.label for x in a], [x.label for x in b], autojunk=False).get_opcodes():
        if kind == "equal":
            joined += [_merge(x, y) for x, y in zip(a[i:j], b[k:m], strict=True)]
        else:
            for own in (*a[i:j], *b[k:m]):
                own.optional = True
                joined.append(own)
    return _fold(joined)


def wrapper_of(element: Element) -> Wrapper:
    """The wrapper of one page."""
    kids: list[Wrapper] = []
    linked = False
    for kid in element.kids:
        if isinstance(kid, str):
            if kid in ("\0", "\1"):
                linked = kid == "\1"
            elif text := " ".join(kid.split()):
                kids.append(Wrapper("#", text=text, chars=len(text), linked=len(text) * linked))
        else:
            kids.append(wrapper_of(kid))
    folded = _fold(kids)
    return Wrapper(element.label, folded, aside=element.aside, chars=sum(k.chars for k in folded), linked=sum(k.linked for k in folded))


def _own_text(wrapper: Wrapper) -> int:
    """Characters outside links and surroundings."""
    if wrapper.aside or wrapper.label.partition(".")[0] == "header":
        return 0
    return sum(map(_own_text, wrapper.kids)) if wrapper.kids else wrapper.chars - wrapper.linked


def _rank(label: str) -> int:
    """How surely an element is the article by its name: 3 for article, 2 for main, 1 for a class or id like it, else 0."""
    tag, *words = label.split(".")
    return 3 if tag == "article" else 2 if tag == "main" else int(tag not in WHOLE and not MAIN_WORDS.isdisjoint(words))


def layout(element: Element) -> int:
    """A number that is equal for pages with the same places of elements named like an article."""
    found: set[str] = set()

    def visit(node: Element, path: str, rank: int) -> None:
        path, own = f"{path} {node.label}", _rank(node.label)
        if own > rank:
            found.add(path)
        for kid in node.kids if max(own, rank) < 3 else ():
            if isinstance(kid, Element) and not kid.aside:
                visit(kid, path, max(own, rank))

    visit(element, "", 0)
    return int.from_bytes(blake2b("\n".join(sorted(found)).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _named(node: Wrapper, path: list[str], rank: int) -> list[tuple[list[str], int]]:
    """(path, characters) of the elements named like an article; one within another only if the outer one has no more text."""
    if node.aside:
        return []
    path, own = [*path, node.label], _rank(node.label)
    inner = [found for kid in node.kids for found in _named(kid, path, max(own, rank))] if max(own, rank) < 3 else []
    if own <= rank:
        return inner
    size = _own_text(node)
    return inner if not size or inner and sum(n for _, n in inner) == size else [(path, size)]


def main_regions(wrapper: Wrapper) -> list[list[str]]:
    """The labels on the way to each element that holds a part of the article.

    Elements named like an article are taken if there are any with text;
    otherwise the smallest region beside which there is no text outside links
    and surroundings.
    """
    if named := _named(wrapper, [], 0):
        return [list(path) for path in dict.fromkeys(tuple(path) for path, _ in named)]
    path, node = [wrapper.label], wrapper
    while node.kids:
        inner = max(node.kids, key=_own_text)
        if inner.repeated or inner.label == "#" or not 0 < _own_text(node) <= _own_text(inner) or inner.label.partition(".")[0] in ("p", "h1", "li"):
            break
        node, path = inner, [*path, inner.label]
    return [path]


def _regions(element: Element, paths: list[list[str]]) -> Iterator[Element]:
    """The elements of a page at the ends of paths of labels, in page order."""
    own = [path[1:] for path in paths if path[0] == element.label]
    if not all(own):
        yield element
    elif own:
        for kid in element.kids:
            if isinstance(kid, Element) and not kid.aside:
                yield from _regions(kid, own)


def main_text(page: str | None, paths: list[list[str]] | None) -> str:
    """The article of a page: the regions its layout's wrapper names, or its own wrapper where those hold nothing."""
    tree = parse(page)
    text = block_text(list(_regions(tree, paths))) if paths else ""
    return text or block_text(list(_regions(tree, main_regions(wrapper_of(tree)))))


def infer_wrapper(pages: list[str]) -> Wrapper:
    """The wrapper of some pages, aligned one after the other."""
    wrapper, *others = [wrapper_of(parse(page)) for page in pages]
    for other in others:
        wrapper = _merge(wrapper, other)
    return wrapper


def _dump(wrapper: Wrapper) -> bytes:
    """A wrapper as a flat list of its nodes, so that deep pages need no deep recursion to be stored."""
    nodes, left = [], [wrapper]
    while left:
        w = left.pop()
        nodes.append((w.label, len(w.kids), w.optional, w.repeated, w.aside, w.text, w.chars, w.linked))
        left += w.kids
    return pickle.dumps(nodes)


def _load(stored: bytes) -> Wrapper:
    done: list[Wrapper] = []
    for label, kids, *rest in reversed(pickle.loads(stored)):
        own = done[len(done) - kids :]
        del done[len(done) - kids :]
        done.append(Wrapper(label, own, *rest))
    return done[0]


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for the pages of each host and layout in a task, or several where they would fill the memory."""
    held: dict[tuple[str | None, int], Wrapper] = {}
    chars = 0

    def stored() -> pa.RecordBatch:
        hosts, layouts = [h for h, _ in held], [n for _, n in held]
        columns = [pa.array(hosts, pa.string()), pa.array(layouts, pa.int64()), pa.array(map(_dump, held.values()), pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["host", "layout", "part"])

    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            tree = parse(text := page.as_py())
            key, own = (host, layout(tree)), wrapper_of(tree)
            if key in held:
                held[key] = _merge(held[key], own)
                continue
            held[key] = own
            chars += len(text)
            if chars > HELD_CHARS:
                yield stored()
                held, chars = {}, 0
    yield stored()


def _join_wrappers(parts: pa.Table) -> pa.Table:
    wrapper, *others = map(_load, sorted(parts["part"].to_pylist()))
    for other in others:
        wrapper = _merge(wrapper, other)
    regions = pa.array([main_regions(wrapper)], pa.list_(pa.list_(pa.string())))
    return pa.table({"host": parts["host"][:1], "layout": parts["layout"][:1], "wrapper": [str(wrapper)], "regions": regions})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, layout, wrapper, regions) of each host's layouts, from all of its pages.

    Each task merges the pages it reads, so that a large host is worked on by
    many; then the wrappers of the tasks are merged.
    """
    ship_package(pages.sparkSession)
    return (
        pages.where("html is not null and html <> ''")
        .select(url_host(F.col("url")).alias("host"), F.col("html").cast("string").alias("html"))
        .mapInArrow(_partial_wrappers, "host string, layout long, part binary")
        .groupBy("host", "layout")
        .applyInArrow(lambda own: _join_wrappers(own), "host string, layout long, wrapper string, regions array<array<string>>")
    )


def _with_layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        layouts = pa.array([layout(parse(page.as_py())) for page in batch.column("html")], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns, layouts], [*batch.schema.names, "layout"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [main_text(page.as_py(), path.as_py()) for page, path in zip(batch.column(2), batch.column(3), strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page.

    Blocks of the article come in page order, one a line, with character
    references decoded and white space collapsed. Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments are
    left out; nothing else is. A null or empty page, or one without an article,
    has an empty text. Pages of a host with the same layout share one wrapper,
    as do those without a host; repeated rows
    are extracted alike; an empty table gives no rows.
    """
    spark = pages.sparkSession
    path = scratch_path(spark, "wrappers")
    infer_wrappers(pages).select("host", "layout", "regions").write.parquet(path)
    # Read back, the table's size is known: Spark broadcasts it where it is small and splits large hosts where not.
    wrappers = spark.read.parquet(path)
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), url_host(F.col("url")).alias("host"))
    kinds = dict(pages.dtypes)
    return (
        rows.mapInArrow(_with_layout, f"page_id {kinds['page_id']}, url {kinds['url']}, html string, host string, layout long")
        .join(wrappers, ["host", "layout"], "left")
        .select("page_id", "url", "html", "regions")
        .mapInArrow(_extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
