"""The article of a web page by two-pass block rules.

A page is cut into blocks at its block elements; parts that never hold the
article (menus, forms, scripts and the like) are left out while reading.  The
first pass decides a block by its length, its share of linked text and its
share of stop words.  Short and middling blocks stay open, and the second pass
gives them the label of their nearest decided neighbours.  The edges of an
``article`` or ``main`` element count as good neighbours, those of the page as
bad ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Blocks with fewer characters are too short to decide by themselves.
SHORT = 70
#: Largest share of linked characters in a good block.
MOST_LINKED = 0.3
#: Share of stop words from which a block is good, and below which it is bad outside an article.
GOOD_STOPS, BAD_STOPS = 0.25, 0.1
#: Sentence ends that make a block good in a language without stop words here.
MANY_SENTENCES = 2

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Polish and Russian.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from has have he in is it of on or that the this to was were which with you
    aber als auch auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von war zu
    au aux avec ce dans de des du elle en est et il je la le les mais ne pas par plus pour que qui se sur un une
    al como con del el ella era los las lo más no para pero por se ser su sus una uno y
    anche che chi da dal della delle di gli ha i il lei nel nella non per più sono sul tra un
    ao com da das do dos e ele em foi mais mas na nas nos o os não pela pelo são seu sua um uma
    aan bij deze dit door een het hij ik maar naar niet om ook op te uit van voor werd zij
    ale był była do jak jest już na nie od oraz po przez się tak to w z za że
    а был была были в во для его ее из и как к на не но о она они от по с так то у что это я
    """.split()
)
BLOCKS = frozenset(
    """
    address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li
    main ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
#: Elements that never hold the article.
LEFT_OUT = frozenset(
    """
    aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template
    textarea
    """.split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Class, id or role words of menus, notices, adverts and reader comments.
FURNITURE = re.compile(
    r"""(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|
    masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|respond|search|share|sharing|
    sidebar|social|sponsor\w*|subscribe|widget)($|[\s_-])""",
    re.IGNORECASE | re.VERBOSE,
)
#: Ids of reader comments.  Other ids of headings name what the heading is about.
COMMENT_IDS = re.compile(r"comments?|respond|disqus\w*", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: The end of a sentence in any script.
SENTENCE_END = re.compile(r"[.!?\u0589\u061F\u06D4\u0964\u1362\u3002\uFF01\uFF1F]")
#: Names that say how a page is laid out around an element, not what the element is.
LAYOUT = re.compile(
    r"(?:(?<=[\s_-])|^)(?:(?:has|no|with|without)[_-]\S*|(?:left|right)[_-]sidebar(?!\S))", re.IGNORECASE
)
#: Elements that a page may leave open and the next block closes.
OFTEN_OPEN = frozenset("dd dt li p td th tr".split())


@dataclass
class Block:
    text: str
    linked: int
    in_article: bool
    heading: bool = False


def is_furniture(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's class, role or id names a menu, notice, advert or reader comments.

    The id of a section must be such a name as a whole, that of a heading only
    one for comments: they are anchors, such as ``related-work``, more often.
    """
    named = dict(attrs)
    ids = named.get("id") or ""
    if tag in HEADINGS and not COMMENT_IDS.fullmatch(ids):
        ids = ""
    elif tag == "section" and re.search(r"[\s_-]", ids):
        ids = ""
    names = " ".join(v for v in (named.get("class"), ids, named.get("role")) if v)
    return bool(names and tag not in ("html", "body", "article", "main") and FURNITURE.search(LAYOUT.sub("", names)))


class HolderReader(HTMLParser):
    """Finds the elements around each ``wanted`` element, by the position of their start tags."""

    def __init__(self, wanted: set[str]) -> None:
        super().__init__(convert_charrefs=True)
        self.wanted = wanted
        self.open: list[tuple[str, tuple[int, int]]] = []
        self.times: Counter[str] = Counter()
        self.holders: set[tuple[int, int]] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in self.wanted:
            for _, position in reversed(self.open):
                if position in self.holders:
                    break
                self.holders.add(position)
        if tag not in VOID:
            self.open.append((tag, self.getpos()))
            self.times[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed = "" if self.times[tag] else tag
        while closed != tag:
            closed, _ = self.open.pop()
            self.times[closed] -= 1


class BlockReader(HTMLParser):
    """Collects the blocks of a page in order.

    Elements at the positions ``holders`` are read whatever their names say.
    """

    def __init__(self, holders: Collection[tuple[int, int]] = ()) -> None:
        super().__init__(convert_charrefs=True)
        self.holders = holders
        self.read: set[str] = set()
        self.missed: set[str] = set()
        self.by_name = False
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.links = self.articles = 0
        self.heading = False
        self.skipped, self.depth = "", 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.articles > 0, self.heading))
        self.parts, self.linked, self.heading = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped in OFTEN_OPEN and tag in BLOCKS:
            self.skipped = ""
        if tag in ("article", "main") and (self.by_name or not self.skipped):
            (self.missed if self.skipped else self.read).add(tag)
        if self.skipped:
            self.depth += tag == self.skipped
            return
        page_header = tag == "header" and not self.articles
        furniture = is_furniture(tag, attrs) and self.getpos() not in self.holders
        if tag not in VOID and (tag in LEFT_OUT or page_header or furniture):
            self.end_block()
            self.skipped, self.depth = tag, 1
            self.by_name = tag not in LEFT_OUT and not page_header
        elif tag in BLOCKS or tag == "header":
            self.end_block()
            self.heading = tag in HEADINGS
            self.articles += tag in ("article", "main")
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links += 1

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if self.depth <= 0:
                self.skipped = ""
        elif tag in BLOCKS or tag == "header":
            self.end_block()
            self.articles = max(0, self.articles - (tag in ("article", "main")))
        elif tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def first_pass(block: Block) -> bool | None:
    """True for text, False for furniture, None where neighbours decide."""
    if block.linked > MOST_LINKED * len(block.text):
        return None if block.heading and block.in_article else False
    if len(block.text) < SHORT:
        return None
    words = re.findall(r"\w+", block.text.lower())
    stops = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if stops >= GOOD_STOPS:
        return True
    if not stops and len(SENTENCE_END.findall(block.text)) >= MANY_SENTENCES:
        return True  # prose in a language without a list here
    return None if stops >= BAD_STOPS or block.in_article else False


def main_text(html: str | None) -> str:
    """The article's blocks joined by empty lines; empty when the page has none.

    An element named like furniture is read after all when it holds the page's
    ``main`` element, or an ``article`` and the page has no other text or
    article.  Reader comments and teasers are often ``article`` elements too.
    """
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    text = joined_text(reader.blocks)
    wanted = reader.missed if not text or not reader.read else reader.missed - {"article"}
    if not wanted:
        return text
    around = HolderReader(wanted)
    around.feed(html or "")
    around.close()
    reader = BlockReader(around.holders)
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return joined_text(reader.blocks)


def joined_text(blocks: list[Block]) -> str:
    """The good ones among ``blocks``."""
    labels = [first_pass(b) for b in blocks]

    def neighbours(order: range) -> list[bool]:
        """For each block, the label of the nearest decided one before it in ``order``."""
        near, last, inside = [False] * len(blocks), False, False
        for i in order:
            if blocks[i].in_article != inside:
                inside = blocks[i].in_article
                last = inside
            near[i] = last
            if labels[i] is not None:
                last = labels[i]
        return near

    before, after = neighbours(range(len(blocks))), neighbours(range(len(blocks) - 1, -1, -1))
    # Between a good and a bad neighbour, text in an article and longer blocks are good.
    return "\n\n".join(
        b.text
        for b, label, x, y in zip(blocks, labels, before, after)
        if label or label is None and (x and y or (x or y) and (b.in_article or len(b.text) >= SHORT))
    )


def extract(
    pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html", url_col: str = "url"
) -> DataFrame:
    """The main text of each page.

    Returns one row per input row: ``page_id``, ``url`` and ``text``.

    * A null or empty page has an empty text, as has one without an article.
    * Null ids and addresses and repeated rows pass through.  An empty table
      gives an empty result.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url_col, html_col).mapInArrow(run, f"page_id {id_type}, url string, text string")
