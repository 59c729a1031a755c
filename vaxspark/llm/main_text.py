"""Main text of web pages from a flat list of text blocks.

A page is cut into blocks at its block-level tags. Each block is described by
its number of words and the share of them inside links, by the same figures of
the blocks before and after it, and by whether it lies in an element that
announces itself as page furniture (navigation, footer, advert, comments, ...)
or in one that holds an article. A decision tree, trained by Spark ML on a
small table of labelled blocks, says which blocks to keep.

Null and empty pages have an empty text. Broken markup is read as far as it
goes; nothing raises an error.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article"]

# Labelled blocks in the order of FEATURES, then 1 for main text: typical
# headings, paragraphs, menus, adverts and footers, with and without elements
# that say what they hold.
LABELLED_BLOCKS = [
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (2, 1.0, 2, 1.0, 9, 0.0, 1, 0, 0),
    (9, 0.0, 1, 1.0, 12, 0.0, 1, 0, 0), (25, 0.0, 1, 1.0, 10, 0.0, 1, 0, 0), (14, 0.1, 40, 0.0, 0, 0.0, 1, 0, 0),
    (6, 0.5, 90, 0.0, 0, 0.0, 1, 0, 0), (60, 0.0, 80, 0.0, 45, 0.0, 1, 1, 0), (12, 0.0, 80, 0.0, 30, 0.0, 1, 1, 0),
    (3, 0.0, 55, 0.0, 4, 0.0, 1, 1, 0), (120, 0.0, 30, 0.0, 10, 0.0, 1, 0, 0), (1, 0.0, 6, 0.0, 2, 0.0, 1, 0, 0),
    (8, 0.0, 9, 0.0, 40, 0.0, 0, 1, 1), (10, 0.0, 1, 1.0, 12, 0.0, 0, 1, 1), (70, 0.0, 10, 0.0, 55, 0.0, 0, 1, 1),
    (1, 0.0, 80, 0.0, 60, 0.0, 0, 1, 1), (2, 0.0, 3, 0.0, 1, 0.0, 0, 1, 1), (4, 1.0, 50, 0.0, 60, 0.0, 0, 1, 1),
    (35, 0.2, 45, 0.0, 14, 0.1, 0, 1, 1), (150, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (5, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1),
    (45, 0.0, 1, 1.0, 60, 0.0, 0, 0, 1), (80, 0.1, 45, 0.0, 70, 0.0, 0, 0, 1), (30, 0.0, 80, 0.0, 3, 1.0, 0, 0, 1),
    (22, 0.0, 30, 0.0, 25, 0.0, 0, 0, 1), (14, 0.0, 50, 0.0, 60, 0.0, 0, 0, 1), (12, 0.0, 40, 0.1, 35, 0.0, 0, 0, 1),
    (2, 1.0, 3, 1.0, 2, 1.0, 0, 0, 0), (3, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), (12, 0.9, 10, 1.0, 14, 0.8, 0, 0, 0),
    (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (5, 0.0, 6, 0.0, 4, 1.0, 0, 0, 0), (30, 0.8, 60, 0.0, 25, 0.9, 0, 0, 0),
    (6, 0.0, 4, 0.5, 0, 0.0, 0, 0, 0), (3, 0.0, 2, 0.0, 5, 0.5, 0, 0, 0), (7, 0.6, 50, 0.0, 4, 0.9, 0, 0, 0),
    # Titles and short lines without links around them.
    (4, 0.0, 0, 0.0, 60, 0.0, 0, 0, 1), (3, 0.0, 0, 0.0, 20, 0.0, 0, 0, 1), (6, 0.0, 3, 0.0, 30, 0.0, 0, 0, 1),
    (2, 0.0, 5, 0.0, 4, 0.0, 0, 0, 1), (5, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    # The last paragraphs before menus and footers of links, and those links.
    (12, 0.0, 8, 0.0, 1, 1.0, 0, 1, 1), (60, 0.0, 45, 0.0, 3, 1.0, 0, 1, 1), (6, 0.0, 30, 0.0, 12, 0.9, 0, 1, 1),
    (90, 0.1, 0, 0.0, 2, 1.0, 0, 1, 1), (20, 0.0, 1, 1.0, 5, 0.6, 0, 1, 1), (60, 0.0, 45, 0.0, 2, 1.0, 0, 0, 1),
    (35, 0.0, 6, 0.0, 5, 1.0, 0, 0, 1), (12, 0.0, 40, 0.0, 3, 1.0, 0, 0, 1), (90, 0.1, 1, 1.0, 9, 0.8, 0, 0, 1),
    (11, 0.0, 25, 0.0, 1, 1.0, 0, 0, 1), (5, 0.0, 40, 0.0, 4, 1.0, 0, 0, 1), (2, 0.0, 60, 0.0, 70, 0.0, 0, 0, 1),
    (4, 0.0, 25, 0.0, 45, 0.0, 0, 0, 1), (5, 0.0, 0, 0.0, 45, 0.0, 0, 0, 1), (3, 0.0, 8, 0.0, 12, 0.0, 0, 0, 1),
    (2, 0.0, 12, 0.0, 2, 1.0, 0, 1, 1), (4, 0.0, 55, 0.0, 0, 0.0, 0, 0, 1), (5, 0.0, 2, 1.0, 40, 0.0, 0, 0, 1),
    (9, 0.0, 5, 0.0, 3, 1.0, 0, 0, 1), (3, 0.0, 5, 0.0, 3, 1.0, 0, 1, 1), (5, 0.0, 3, 0.0, 2, 1.0, 0, 1, 1),
    (2, 1.0, 2, 1.0, 60, 0.0, 0, 0, 0), (1, 1.0, 1, 1.0, 35, 0.0, 0, 0, 0), (3, 1.0, 3, 1.0, 2, 1.0, 0, 1, 0),
    (8, 1.0, 7, 1.0, 9, 1.0, 0, 1, 0), (8, 1.0, 5, 1.0, 70, 0.0, 0, 0, 0), (7, 1.0, 30, 0.0, 25, 0.0, 0, 0, 1),
    (4, 1.0, 20, 0.0, 30, 0.0, 0, 1, 1), (6, 1.0, 0, 0.0, 12, 0.0, 0, 1, 1), (3, 1.0, 45, 0.0, 8, 0.0, 0, 0, 1),
    (6, 1.0, 4, 1.0, 80, 0.0, 1, 0, 0), (9, 1.0, 0, 0.0, 45, 0.0, 1, 0, 0), (4, 1.0, 40, 0.0, 80, 0.0, 1, 1, 0),
    (1, 1.0, 60, 0.0, 1, 1.0, 0, 0, 0), (2, 1.0, 80, 0.0, 2, 1.0, 1, 0, 0), (3, 1.0, 70, 0.0, 3, 1.0, 0, 1, 0),
    (1, 1.0, 90, 0.0, 0, 0.0, 1, 0, 0),
]

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|button|title|math|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_HOLDERS = frozenset("article aside body div dl footer form header main nav ol section table ul".split())
_FURNITURE = frozenset("aside footer form header nav".split())
_NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Words that name page furniture in a class or id, such as "site-footer".
_FURNITURE_WORD = re.compile(
    r"ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|contentinfo|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|modal"
    r"|nav\w*|newsletter|notices?|overlay|pagination|popup|promo\w*|recommend\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscri\w*|toolbar|widget"
)
# A name with one of these words tells how an element looks or what it is about,
# as "has-sidebar" and "comments-open" do, not what it is.
_STATES = frozenset("active category closed columns disabled enabled format has hidden hide is layout no off on open show tag template theme topic type visible with without".split())


def _announces_furniture(names: str) -> bool:
    for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split():
        words = re.split(r"[^a-z]+", name)
        if not _STATES.intersection(words) and any(map(_FURNITURE_WORD.fullmatch, words)):
            return True
    return False


class _Holder:
    """An element that holds blocks: whether its tag or its names announce page
    furniture, whether it lies in an article, whether it holds the page's title
    or main element, and its number of words."""

    __slots__ = ("article", "by_name", "by_tag", "furniture", "name", "parent", "title", "words")

    def __init__(self, name: str, parent: _Holder | None, by_tag: bool, by_name: bool, article: bool):
        self.name, self.parent, self.by_tag, self.by_name, self.article = name, parent, by_tag, by_name, article
        self.title, self.words, self.furniture = name == "main", 0, False


class _Blocks:
    """The text blocks of one page with their own figures."""

    def __init__(self, page: str):
        self.found: list[tuple[str, int, float, _Holder]] = []
        self.text: list[str] = []
        self.linked: list[str] = []
        self.open = [_Holder("", None, False, False, False)]
        self.all = self.open[:]
        self.link = False
        end = 0
        for tag in _TAG.finditer(page):
            self._add(page[end : tag.start()])
            end = tag.end()
            if tag["name"]:
                self._tag(tag["name"].lower(), bool(tag["close"]), tag["attributes"])
        self._add(page[end:])
        self._close()
        self._judge()
        self.blocks = [(text, words, links, int(holder.furniture), int(holder.article)) for text, words, links, holder in self.found]

    def _add(self, text: str) -> None:
        if text:
            self.text.append(text)
            if self.link:
                self.linked.append(text)

    def _tag(self, name: str, closing: bool, attributes: str) -> None:
        if name == "a":
            self.link = not closing
        if name == "br":
            self._add(" ")
        if name in _INLINE:
            return
        self._close()
        if name == "h1":
            self.open[-1].title = True
        if name not in _HOLDERS:
            return
        if closing:
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].name == name:
                    del self.open[k:]
                    break
        elif not attributes.endswith("/"):
            around = self.open[-1]
            says = " ".join(filter(None, (x for m in _NAMED.findall(attributes) for x in m)))
            # The header of an article holds its title.
            by_tag = name in _FURNITURE and not (name == "header" and around.article)
            holder = _Holder(name, around, by_tag, name != "body" and _announces_furniture(says), around.article or name in ("article", "main"))
            self.open.append(holder)
            self.all.append(holder)

    def _close(self) -> None:
        if self.text:
            text = " ".join(html.unescape("".join(self.text)).split())
            if text:
                words = text.count(" ") + 1
                linked = len(html.unescape("".join(self.linked)).split())
                self.found.append((text, words, min(1.0, linked / words), self.open[-1]))
                self.open[-1].words += words
            self.text, self.linked = [], []

    def _judge(self) -> None:
        """Furniture is what lies in an element that announces it. A name
        doesn't count on an element with the title and most words of the page."""
        for holder in reversed(self.all[1:]):
            holder.parent.words += holder.words
            holder.parent.title |= holder.title
        for holder in self.all[1:]:
            whole = holder.title and 2 * holder.words > self.all[0].words
            holder.furniture = holder.parent.furniture or holder.by_tag or (holder.by_name and not whole)


def blocks_with_features(page: str) -> Iterator[tuple[str, tuple[float, ...]]]:
    """(text, features) of every block of a page, in page order."""
    blocks = _Blocks(page).blocks
    outside = ("", 0, 0.0, 0, 0)
    for before, own, after in zip([outside, *blocks], blocks, [*blocks[1:], outside], strict=False):
        yield own[0], (own[1], own[2], before[1], before[2], after[1], after[2], own[3], own[4])


def train_block_tree(spark: SparkSession, labelled: list[tuple] = LABELLED_BLOCKS, depth: int = 5) -> tuple:
    """A decision tree as nested (feature, threshold, at most, above) tuples;
    its leaves are True for main text."""
    table = spark.createDataFrame([tuple(map(float, row)) for row in labelled], [*FEATURES, "label"]).coalesce(1)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    model = DecisionTreeClassifier(maxDepth=depth, seed=1).fit(rows)

    def walk(node):
        if node.subtreeDepth() == 0:
            return node.prediction() == 1.0
        split = node.split()
        return split.featureIndex(), split.threshold(), walk(node.leftChild()), walk(node.rightChild())

    return walk(model._call_java("rootNode"))


def _is_main(tree, features: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def extract_main_text(pages: DataFrame, tree: tuple) -> DataFrame:
    """``pages`` with a column text in place of html: the kept blocks, one a line."""
    rows = pages.select(F.struct(*[c for c in pages.columns if c not in ("html", "text")]).alias("_row"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(text for text, features in blocks_with_features(page.as_py()) if _is_main(tree, features)) for page in batch.column("_html")]
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(texts, pa.string())], ["_row", "text"])

    return rows.mapInArrow(run, StructType([rows.schema["_row"], StructField("text", StringType())])).select("_row.*", "text")
