"""The main text of web pages, without menus, adverts, notices, forms and comments.

A page becomes a flat list of text blocks: what lies between two tags that
start or end a block. Each is described by its number of words, the share of
them in links, the same of the blocks before and after it, and by whether the
closest telling element around it belongs to an article or to the page's
furniture. A decision tree, trained on the labelled blocks in
``page_samples``, decides which blocks stay.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.frames import table
from tallybook.llm.page_samples import PAGES

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split()
)
# Elements whose text isn't part of the page's prose.
SILENT = frozenset("button canvas datalist iframe noscript object option script select style svg template textarea title".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An open element that the same or a related one ends, and where to stop looking for it.
ENDED_BY = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    **dict.fromkeys(["tr"], ({"tr"}, {"table"})),
}

# What tags, roles, and the words in a class or id say about an element.
FURNITURE_TAGS = frozenset("aside dialog footer form menu nav search".split())
ARTICLE_TAGS = frozenset(["article", "main"])
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form navigation search".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager "
    "pagination popup promo promotion related replies respond reviews share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "inside"]
_BLOCK = pa.struct([("text", pa.string()), *[(f, pa.float64()) for f in FEATURES]])
_OPEN_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")


def _inside(tag: str, attrs: dict, around: int) -> int:
    """1 in an article, -1 in the page's furniture, else what holds ``around`` the element."""
    words = set(re.findall("[a-z]+", f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower())) if tag not in ("html", "body") else set()
    role = (attrs.get("role") or "").lower()
    if tag in FURNITURE_TAGS or words & FURNITURE_WORDS or role in FURNITURE_ROLES:
        return -1
    if tag in ARTICLE_TAGS or words & ARTICLE_WORDS or role in ("main", "article"):
        return around if around < 0 and tag != "main" else 1
    if tag == "header" or "header" in words:
        return around or -1
    return around


class _Page(HTMLParser):
    """Collects ``blocks``: lists of text, words, words in links, and what the block lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int, bool]] = []  # tag, inside, silent
        self.parts: list[str] = []
        self.linked, self.link = 0, None

    def _end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            inside = self.open[-1][1] if self.open else 0
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)), inside))
        self.parts, self.linked = [], 0

    def _cut(self, depth: int) -> None:
        del self.open[depth:]
        if self.link is not None and self.link > depth:
            self.link = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.link = len(self.open)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS and tag not in SILENT:
            return
        if tag in BLOCKS:
            self._end_block()
            if self.open and self.open[-1][0] == "p":
                self._cut(len(self.open) - 1)
            ended, limits = ENDED_BY.get(tag, ((), ()))
            for depth in range(len(self.open) - 1, -1, -1) if ended else ():
                if self.open[depth][0] in limits:
                    break
                if self.open[depth][0] in ended:
                    self._cut(depth)
                    break
        if tag not in EMPTY:
            _, around, silent = self.open[-1] if self.open else ("", 0, False)
            named = dict(attrs)
            self.open.append((tag, _inside(tag, named, around), silent or tag in SILENT or "hidden" in named))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        if tag not in BLOCKS and tag not in SILENT:
            return
        if tag in BLOCKS:
            self._end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._cut(depth)
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            return
        self.parts.append(data)
        if self.link is not None:
            self.linked += len(data.split())


def text_blocks(html: str) -> list[dict]:
    """The text blocks of a page in order, with their ``FEATURES``."""
    page = _Page()
    page.feed(_OPEN_TAG.sub("", html))
    page.close()
    page._end_block()
    shares = [(float(n), linked / n) for _, n, linked, _ in page.blocks]
    around = [(0.0, 0.0), *shares, (0.0, 0.0)]
    return [
        dict(zip(["text", *FEATURES], (text, *shares[i], *around[i], *around[i + 2], float(inside))))
        for i, (text, _, _, inside) in enumerate(page.blocks)
    ]


def labelled_blocks() -> list[tuple[list[float], float]]:
    """Features and labels of the sample pages' blocks, where ``+9`` stands for nine words of main text and ``-9`` for others."""
    rows = []
    for page in PAGES:
        page = re.sub(r"([+-])(\d+)", lambda m: " ".join([m[1]] * int(m[2])), page)
        rows += [([b[f] for f in FEATURES], float(b["text"][0] == "+")) for b in text_blocks(page)]
    return rows


def block_rule(spark: SparkSession) -> Callable[[Column], Column]:
    """The decision tree learned from the labelled blocks, as a condition on a block."""
    rows = [(Vectors.dense(x), y) for x, y in labelled_blocks()]
    tree = DecisionTreeClassifier(maxDepth=8, maxBins=64, seed=1).fit(spark.createDataFrame(rows, ["features", "label"]))

    def rule(node, block: Column) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction() == 1)
        split = node.split()
        low = block[FEATURES[split.featureIndex()]] <= split.threshold()
        return F.when(low, rule(node.leftChild(), block)).otherwise(rule(node.rightChild(), block))

    root = tree._call_java("rootNode")
    return lambda block: rule(root, block)


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the kept blocks of every page in order, an empty line between them.

    White space inside a block becomes one space; character references are
    decoded. Pages without html or without main text have an empty text.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = pa.array([text_blocks(html.as_py() or "") for html in batch["html"]], pa.list_(_BLOCK))
            yield pa.record_batch([batch["page_id"], batch["url"], blocks], ["page_id", "url", "blocks"])

    fields = ", ".join(["text: string", *[f"{f}: double" for f in FEATURES]])
    parsed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    parsed = parsed.mapInArrow(parse, f"page_id long, url string, blocks array<struct<{fields}>>")
    kept = F.transform(F.filter("blocks", block_rule(pages.sparkSession)), lambda block: block["text"])
    text = parsed.select("page_id", "url", F.array_join(kept, "\n\n").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(table(spark, folder, "pages"))
