"""The main text of web pages, by wrappers learned from pages of the same host.

Pages of a host share a template. The trees of some of them are aligned by simple
tree matching: nodes whose text varies are content, and the smallest element that
holds nearly all varying text is the host's content element. Nodes that come with
the same text in half of a host's articles are template, wherever they stand; they
are counted over all pages. On each page the content element's text is taken,
without the template's nodes and without parts that are never article text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.storage import stored, table

SAMPLE_PAGES = 12
BROADCAST_HOSTS = 100_000
#: Articles that a node must come with, at least, to be taken for a part of the template.
LEAST_ARTICLES = 3
#: Elements nested deeper than this stand beside the one they are in, as in browsers.
DEEPEST = 200
#: Elements that can hold an article.
HOLDERS = frozenset("html body main article section div center table tbody tr td".split())

#: A tag's attributes: quotes only count after an equals sign.
_ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+"
_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>|<[!?/][^>]*>|[^<]+|<",
    re.S | re.I,
)
_CUT_OFF = re.compile(r"<[a-zA-Z/!?][^>]*\Z")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
#: Elements that don't break a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
OUTSIDE = frozenset("head nav header footer aside form button select option menu dialog object audio video canvas".split())
#: The same by a word in an element's class, id or role.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead"
    r"|comments?|disqus|replies|share|sharing|social|related|recommended|newsletter|subscribe|signup|popup|modal|overlay|toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])",
    re.I,
)
#: Names that only sound like those: what a page lacks or has elsewhere, and an article's own head.
OWN_NAMES = re.compile(r"(?:^|(?<=\s))(?:(?:no|has|with|without)[-_]\S*|(?:article|post|entry|story)[-_]+header)(?=\s|$)", re.I)
#: Elements that are never judged by their names, as all of the article may be in them.
TRUSTED = frozenset("html body main article".split())
#: Elements that an opening tag ends if they are still open.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_SCOPES = frozenset("ul ol dl table article section div body main aside nav header footer form blockquote".split())


class Node:
    """An element with its name (tag, class and id) and its texts and elements in order."""

    __slots__ = ("tag", "name", "outside", "parts")

    def __init__(self, tag: str, attributes: str = ""):
        names = " ".join(next(filter(None, found), "") for found in _NAMES.findall(attributes)) if attributes else ""
        self.tag, self.name, self.parts = tag, f"{tag}.{names}" if names else tag, []
        named = tag not in TRUSTED and bool(names) and bool(OUTSIDE_NAMES.search(OWN_NAMES.sub(" ", names)))
        self.outside = tag in OUTSIDE or named or bool(attributes and _HIDDEN.search(attributes))

    def elements(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]


def parse(html: str) -> Node:
    """The page's tree; elements left open end where the next one of their kind or their parent ends."""
    root = Node("page")
    open_nodes = [root]
    if html.rfind("<") > html.rfind(">") and _CUT_OFF.search(html, html.rfind(">") + 1):
        html += ">"  # a tag that the page's end cuts off
    for token in _TOKENS.finditer(html):
        text, tag = token[0], token[3]
        if tag is None:
            if not text.startswith("<") or text == "<":
                open_nodes[-1].parts.append(unescape(text))
            continue
        tag = tag.lower()
        if token[2]:
            for place in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[place].tag == tag:
                    del open_nodes[place:]
                    break
                if tag in INLINE and open_nodes[place].tag not in INLINE:
                    break
            continue
        ended = ENDS.get(tag) or ({"p"} if tag not in INLINE else None)
        if tag == "body":
            del open_nodes[2 if len(open_nodes) > 1 and open_nodes[1].tag == "html" else 1 :]
        elif ended:
            for place in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[place].tag in _SCOPES:
                    break
                if open_nodes[place].tag in ended:
                    del open_nodes[place:]
        node = Node(tag, token[4])
        if len(open_nodes) > DEEPEST:
            open_nodes.pop()
        open_nodes[-1].parts.append(node)
        if tag not in VOID and not token[4].endswith("/"):
            open_nodes.append(node)
    return root


def _own_text(node: Node) -> str:
    return " ".join(" ".join(p for p in node.parts if isinstance(p, str)).split())


def match_trees(one: Node, two: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest number of nodes that two trees share in order, and the pairs."""
    if one.name != two.name:
        return 0, []
    left, right = one.elements(), two.elements()
    found = [[match_trees(a, b) for b in right] for a in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(1, len(left) + 1):
        for j in range(1, len(right) + 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + found[i - 1][j - 1][0])
    pairs, i, j = [(one, two)], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += found[i][j][1]
    return best[-1][-1] + 1, pairs


def learn_wrapper(pages: list[str]) -> list[str]:
    """A host's content element, as names from the page down; empty if there are too few pages to tell what varies."""
    trees = [parse(page) for page in dict.fromkeys(pages)]
    if len(trees) < 2:
        return []
    reference = trees[0]
    texts: dict[int, list[str]] = {}
    for other in trees[1:]:
        for node, partner in match_trees(reference, other)[1]:
            texts.setdefault(id(node), []).append(_own_text(partner))

    def varying(node: Node) -> int:
        """Characters that vary below a node that may be article text."""
        if node.outside:
            return 0
        own = _own_text(node)
        changes = any(t != own for t in texts.get(id(node), [""]))
        return len(own) * changes + sum(map(varying, node.elements()))

    total, path, node = varying(reference), [], reference
    while total:
        # Other pages may have several articles, so the search ends at the element around them.
        inner = [child for child in node.elements() if child.tag in HOLDERS - {"article"} and varying(child) >= 0.9 * total]
        if not inner:
            break
        node = inner[0]
        path.append(node.name)
    return path


def _find(node: Node, path: list[str]) -> Node | None:
    for name in path:
        node = next((child for child in node.elements() if child.name == name and not child.outside), None)
        if node is None:
            return None
    return node


def _outermost(node: Node, wanted: str) -> list[Node]:
    """The elements of a kind below a node that lie in no other of that kind."""
    if node.outside:
        return []
    return [node] if node.tag == wanted else [found for child in node.elements() for found in _outermost(child, wanted)]


def _text_size(node: Node) -> int:
    return 0 if node.outside else sum(len(p.strip()) if isinstance(p, str) else _text_size(p) for p in node.parts)


def _content(page: Node, path: list[str]) -> list[Node]:
    """The elements that make up the article: those so marked, if they hold most of the content element's text, else that element."""
    element = (_find(page, path) if path else None) or page
    for mark in ("article", "main"):
        found = _outermost(element, mark)
        if found and 2 * sum(map(_text_size, found)) >= _text_size(element):
            return found
    return [element]


def _identity(node: Node) -> int | None:
    """A number for an element's name and own text; None without text."""
    own = _own_text(node)
    return int.from_bytes(blake2b(f"{node.name} {own}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) if own else None


def main_text(html: str | None, path: list[str], template: frozenset[int] = frozenset(), seen: set[int] | None = None) -> str:
    """The article's blocks, one a line, without the template's elements. ``seen`` takes the identities of those that are left."""
    if not html:
        return ""
    blocks: list[list[str]] = [[]]

    def read(node: Node) -> None:
        if node.outside:
            return
        if template or seen is not None:
            identity = _identity(node)
            if identity in template:
                return
            if seen is not None and identity is not None:
                seen.add(identity)
        breaks = node.tag not in INLINE
        if breaks:
            blocks.append([])
        for part in node.parts:
            if isinstance(part, str):
                blocks[-1].append(part)
            elif part.tag == "br":
                blocks[-1].append(" ")
            else:
                read(part)
        if breaks:
            blocks.append([])

    for node in _content(parse(html), path):
        read(node)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def _template_nodes(pages: DataFrame) -> DataFrame:
    """For each host, the identities of elements that at least half of its articles come with (host, template).

    Pages whose longest paragraphs are equal show one article, so copies of an
    article don't make it a part of the template. A host's list is at most twice as
    long as its pages have elements on average.
    """

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, html, path in zip(*(column.to_pylist() for column in batch.columns)):
                seen: set[int] = set()
                longest = max(main_text(html, path or [], seen=seen).split("\n"), key=len)
                article = int.from_bytes(blake2b(longest.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                yield pa.RecordBatch.from_pylist([{"host": host, "article": article, "nodes": list(seen)}], _SURVEY)

    found = stored(pages.select("host", "html", "path").mapInArrow(survey, "host string, article long, nodes array<long>"), "page-nodes")
    articles = found.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    nodes = found.select("host", "article", F.explode("nodes").alias("node")).distinct().groupBy("host", "node").agg(F.count("*").alias("times"))
    fixed = nodes.where(F.col("times") >= LEAST_ARTICLES).join(articles, "host").where("2 * times >= articles")
    return fixed.groupBy("host").agg(F.collect_list("node").alias("template"))


_SURVEY = pa.schema([("host", pa.string()), ("article", pa.int64()), ("nodes", pa.list_(pa.int64()))])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Each page's page_id, url, text (empty if there is none) and n_chars.

    A host's content element is learned from about 12 of its pages, chosen by a hash
    of the page_id, and its template is counted over all. Pages without a url are one
    host. A null or empty page has an empty text; repeated rows are extracted alike.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).withColumn("host", host)

    hosts = stored(pages.groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    few = hosts.count() <= BROADCAST_HOSTS
    known = F.broadcast(hosts) if few else hosts
    chosen = F.pmod(F.xxhash64("page_id"), F.lit(1_000_003)) <= F.lit(SAMPLE_PAGES * 1_000_003) / F.col("pages")

    def learn(group: pa.Table) -> pa.Table:
        path = learn_wrapper([h for h in group["html"].to_pylist() if h])
        return pa.table({"host": [group["host"][0].as_py()], "path": pa.array([path], pa.list_(pa.string()))})

    def with_host(frame: DataFrame, hosts: DataFrame) -> DataFrame:
        return frame.join(F.broadcast(hosts) if few else hosts, "host", "left")

    sample = pages.select("host", "page_id", "html").join(known, "host").where(chosen)
    wrappers = stored(sample.select("host", "html").groupBy("host").applyInArrow(learn, "host string, path array<string>"), "wrappers")
    wrapped = with_host(pages, wrappers)
    templates = stored(_template_nodes(wrapped), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, path or [], frozenset(template or [])) for html, path, template in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    found = with_host(wrapped, templates).select("page_id", "url", "html", "path", "template")
    return found.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return extract_pages(table(spark, sf_dir, "pages"))
