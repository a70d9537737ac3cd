"""Main text of web pages from boosted trees over the nodes of the page.

Each block element is a node with features of its subtree, its place and its
attributes. Boosted trees give every node that holds text the odds of being
main text. Decoding then settles the page from the top: a subtree is kept
whole, dropped whole, or decided child by child at a price, so no node
contradicts a choice made above it.

The trees learn from pages that mark their article and its surroundings with
telling elements. Every training page is also shown with those elements and
attributes replaced by plain containers, so that the trees learn to do without.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.storage import fixed_choice, read_corpus_table, stored

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg iframe object select datalist button textarea".split())
IN_HEAD = frozenset("title style script noscript template".split())
INLINE = frozenset("a abbr b bdi bdo cite code em font i kbd label mark q s small span strong sub sup time u var".split())
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
OPENS_BLOCK = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header main nav ol pre section table ul".split())

# Whole words of names and attributes: "form" and "story" say something, "information" and "history" do not.
CONTENT_MARKS = frozenset(
    "article articles articlebody articletext main maincontent content contents contentbody post posts postbody postcontent"
    " entry entrycontent story storybody bodytext hentry".split()
)
OTHER_MARKS = frozenset(
    "nav navs navbar navigation topnav subnav sidenav menu menus submenu menubar header headers masthead foot footer footers"
    " side sidebar sidebars aside asides widget widgets ad ads adsense advert adverts advertisement advertisements advertising"
    " banner banners promo promos promotion promotions promoted sponsor sponsors sponsored cookie cookies consent notice notices"
    " comment comments commentlist reply replies form forms login subscribe newsletter newsletters share shares sharing sharedaddy"
    " social related breadcrumb breadcrumbs popup popups modal modals".split()
)
# Elements that stand beside an article's text by their meaning.
BESIDE = frozenset(("nav", "aside", "footer"))


@lru_cache(maxsize=10_000)
def telling_marks(own: str) -> tuple[bool, bool]:
    """Whether an element's name and attributes speak for main text, and for anything else."""
    words = re.split(r"[\s_-]+", own)
    return not CONTENT_MARKS.isdisjoint(words), not OTHER_MARKS.isdisjoint(words)


@dataclass(slots=True)
class Node:
    """A block element; its texts and child blocks are in ``parts``, in page order."""

    tag: str
    parent: Node | None
    depth: int
    content: bool = False
    other: bool = False
    hidden: bool = False
    parts: list = field(default_factory=list)
    own: int = 0
    text: int = 0
    links: int = 0
    nodes: int = 1
    marks: int = 0
    features: list | None = None


class PageReader(HTMLParser):
    """Builds the nodes of a page and closes what authors leave open, as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("", None, 0)
        self.in_link = False
        self.open = defaultdict(int)

    def close_up_to(self, node: Node):
        """Close every open element inside ``node``."""
        while self.at is not node:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        if tag in INLINE or tag in VOID:
            self.in_link = tag == "a" or self.in_link
            if tag == "br":
                self.at.parts.append(" ")
            return
        self.in_link = False
        if self.at.tag in CLOSES.get(tag, ("p",) if tag in OPENS_BLOCK else ()):
            self.close_up_to(self.at.parent)
        elif self.at.tag == "head" and tag not in IN_HEAD:
            self.close_up_to(self.at.parent)
        own = " ".join([tag, *[v for k, v in attrs if k in ("class", "id", "role") and v]]).lower()
        content, other = telling_marks(own) if tag not in ("html", "body") else (False, False)
        # An article is one whatever its categories are called.
        other = other and tag not in ("article", "main")
        child = Node(tag, self.at, self.at.depth + 1, self.at.content or content, self.at.other or other, self.at.hidden or tag in HIDDEN)
        self.at.parts.append(child)
        self.at = child
        self.open[tag] += 1

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        if self.open[tag]:
            node = self.at
            while node.tag != tag:
                node = node.parent
            self.close_up_to(node.parent)

    def handle_data(self, data):
        if not self.at.hidden:
            self.at.parts.append(data)
            if self.in_link:
                self.at.links += len(data.strip())


def read_page(html: str) -> list[Node]:
    """All nodes of a page in page order, with their features."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    nodes, todo = [], [reader.root]
    while todo:
        node = todo.pop()
        nodes.append(node)
        todo += [p for p in reversed(node.parts) if isinstance(p, Node)]
    for node in reversed(nodes):
        texts = [p for p in node.parts if isinstance(p, str)]
        node.own = sum(len(t.strip()) for t in texts)
        node.text += node.own
        node.marks += sum(t.count(".") + t.count(",") for t in texts)
        if up := node.parent:
            up.text, up.links, up.nodes, up.marks = up.text + node.text, up.links + node.links, up.nodes + node.nodes, up.marks + node.marks
    total, before = max(nodes[0].text, 1), 0
    alike = Counter((id(n.parent), n.tag) for n in nodes)
    for node in nodes:
        up = node.parent or node
        node.features = [float(x) for x in (
            node.content, node.other, min(node.depth, 20), log1p(node.text), node.links / max(node.text, 1),
            log1p(node.text / node.nodes), min(alike[id(node.parent), node.tag], 50), before / total, up.text / total,
            re.fullmatch("h[1-6]", node.tag) is not None, node.tag == "p", node.tag in ("li", "td", "th"),
            log1p(up.text / up.nodes), 100 * node.marks / max(node.text, 1),
        )]
        before += node.own
    return nodes


def decode(nodes: list[Node], odds: np.ndarray, price: float) -> str:
    """The text of the best consistent choice of nodes, white space folded.

    ``odds`` are the log odds of each node's own text. Longer texts count more.
    """
    place = {id(node): i for i, node in enumerate(nodes)}
    gain = odds * np.log1p([node.own for node in nodes])
    whole, mixed = gain.copy(), np.maximum(gain, 0) - price
    for i in range(len(nodes) - 1, 0, -1):
        up = place[id(nodes[i].parent)]
        whole[up] += whole[i]
        mixed[up] += max(whole[i], mixed[i], 0)
    out, todo = [], [(nodes[0], False)]
    while todo:
        part, kept = todo.pop()
        if isinstance(part, str):
            out.append(part)
            continue
        i = place[id(part)]
        kept = kept or whole[i] >= max(mixed[i], 0)
        if kept or mixed[i] > 0:
            inside = [(p, kept) for p in part.parts if isinstance(p, Node) or kept or gain[i] > 0]
            todo += [(" ", True), *reversed(inside), (" ", True)]
    return " ".join("".join(out).split())


@dataclass
class BoostedTrees:
    """Fitted trees as arrays, for use on rows inside tasks; the value is in log odds."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, model) -> BoostedTrees:
        """Read the trees of a fitted gradient-boosted classifier."""
        found = []
        for tree, weight in zip(model.trees, model.treeWeights):
            rows, todo = [], [(tree._call_java("rootNode"), -1)]
            while todo:
                node, parent = todo.pop()
                if parent >= 0:
                    rows[parent][2].append(len(rows))
                split = node.split() if node.subtreeDepth() else None
                rows.append((split.featureIndex() if split else -1, split.threshold() if split else 0.0, [], 2 * weight * node.prediction()))
                if split:
                    todo += [(node.rightChild(), len(rows) - 1), (node.leftChild(), len(rows) - 1)]
            feature, cut, children, value = zip(*rows)
            found.append((np.array(feature), np.array(cut), np.array([c or [0, 0] for c in children]), np.array(value)))
        return cls(found)

    def odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, children, value in self.trees:
            node = np.zeros(len(rows), int)
            while (open_to := feature[node] >= 0).any():
                node = np.where(open_to, children[node, (rows[every, feature[node]] > cut[node]).astype(int)], node)
            total += value[node]
        return total


PLAIN = re.compile(r"(</?)(?:article|main|nav|header|footer|aside)\b", re.IGNORECASE)
ATTRIBUTES = re.compile(r"""\s(?:class|id|role)\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


@dataclass(frozen=True)
class ExtractionParams:
    """``pages`` bounds the training pages, and ``longest`` their characters."""

    pages: int = 400
    longest: int = 100_000
    trees: int = 20
    depth: int = 4
    price: float = 1.0
    seed: int = 7


def training_label(node: Node) -> float | None:
    """1 for main text and 0 for other text; None where a mark alone speaks against text of an article.

    Marks are words that authors choose freely, such as a category's name. They
    count against an article's text only on an element that stands beside it
    by its meaning, or that is mostly links.
    """
    if not (node.content and node.other):
        return float(node.content)
    while node.other:
        if node.tag in BESIDE or 2 * node.links > node.text:
            return 0.0
        node = node.parent
    return None


def fit_nodes(
    pages: DataFrame, page_id: str = "page_id", html: str = "html", params: ExtractionParams = ExtractionParams()
) -> BoostedTrees | None:
    """Trees from a fixed choice of pages that mark an article; None if there is nothing to tell apart."""
    marked = pages.where(F.col(html).rlike("(?i)<(article|main)\\b") & (F.length(html) <= params.longest)).select(page_id, html)
    texts = fixed_choice(marked, params.pages, page_id, params.seed).toPandas()[html]
    rows = []
    for text in texts:
        nodes = read_page(text)
        plain = read_page(ATTRIBUTES.sub("", PLAIN.sub(r"\1div", text)))
        for node, disguised in zip(nodes, plain):
            if node.own and (label := training_label(node)) is not None:
                rows += [(label, node.features), (label, disguised.features)]
    if len({label for label, _ in rows}) < 2:
        return None
    examples = pages.sparkSession.createDataFrame(rows, "label double, features array<double>")
    examples = stored(examples.select("label", array_to_vector("features").alias("features")), "node-examples")
    return BoostedTrees.of(GBTClassifier(maxIter=params.trees, maxDepth=params.depth, stepSize=0.3, seed=params.seed).fit(examples))


def extract_text(
    pages: DataFrame, trees: BoostedTrees | None, page_id: str = "page_id", url: str = "url", html: str = "html",
    params: ExtractionParams = ExtractionParams(),
) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every input row; NULL or empty html gives an empty text.

    Without trees, telling elements and attributes alone decide.
    """

    def main_texts(sources: list[str | None]) -> list[str]:
        read = [read_page(source or "") for source in sources]
        features = np.array([node.features for nodes in read for node in nodes])
        odds = trees.odds(features) if trees else 1.0 - 3.0 * features[:, 1]
        return [decode(nodes, own, params.price) for nodes, own in zip(read, np.split(odds, np.cumsum([len(n) for n in read])[:-1]))]

    def run(batches):
        for batch in batches:
            texts = []
            # A few pages at a time bound the memory and still share the work on the trees.
            for at in range(0, batch.num_rows, 64):
                texts += main_texts(batch.column(2).slice(at, 64).to_pylist())
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(page_id).cast("long"), url, html)
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_text(pages, fit_nodes(pages))
