"""The main text of web pages, from features of flat text blocks.

A page is read as a row of text blocks, without its tree. Each block has a word
count, a link density, those of its neighbours, and what kind of element it
stands in. A small decision tree, trained on the labelled blocks below, tells
main text from menus, adverts, notices and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose content is never shown as text.
UNSEEN = {"script", "style", "head", "title", "noscript", "template", "svg", "iframe", "object", "canvas", "math"}
# Elements that can stand in a page's head. Any other begins its body.
HEAD_ELEMENTS = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# Elements that frame a page or take input.
FRAMES = {"nav", "header", "footer", "aside", "button", "select", "textarea", "menu", "dialog", "label"}
# Elements that take input, but stand around the whole page on some sites.
FORMS = {"form", "fieldset"}
# Elements that stay inside a block of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "mark", "nobr", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in the class, id or role of an element that holds no main text.
SIDE_WORDS = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu"
    r"|modal|nav|navbar|navigation|newsletter|notices?|pagination|pager|popup|promo\w*|related|replies|respond|search"
    r"|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo|alert)(?![a-z])"
)
# Names of page parts that a layout's class may mention, as in "layout-sidebar-right".
LAYOUT_WORDS = {"ad", "ads", "banner", "menu", "nav", "navbar", "search", "sidebar", "social", "toolbar", "widget"}
# What an article can be in spite of its element: a reader's.
READERS = {"comment", "comments", "reply", "replies"}
# Words outside marked elements up to which a page seems to have no main text.
FEW_WORDS = 10
# Classes that tell what a text is about.
TOPIC_NAMES = re.compile(r"(?<!\S)(category|tag|topic|post|type|format|section)-\S+")
# Classes that tell what a page has or shows elsewhere, not what the element is.
STATE_NAMES = re.compile(r"(?<![a-z])(has|no|with|without)[-_]\S*|\S+[-_](open|closed)(?!\S)")


@dataclass
class Block:
    """A piece of text between block-level tags."""

    text: str
    words: int
    link_words: int
    side: bool
    article: bool


@dataclass
class _Mark:
    """An element that seems to hold no main text, and its blocks. ``certain`` is
    false where its name may also be that of a wrapper around the main text."""

    certain: bool
    begin: int
    end: int = -1


@dataclass
class _Open:
    tag: str
    unseen: bool
    article: bool
    link: bool
    mark: _Mark | None = None


# Elements that end when another begins, though their end tag is left out: the
# ones that end, and the element beyond which none does.
_CELLS, _ROWS = {"td", "th"}, {"td", "th", "tr"}
_PARTS = _ROWS | {"thead", "tbody", "tfoot"}
ENDED_BY = {
    "td": (_CELLS, {"table"}), "th": (_CELLS, {"table"}), "tr": (_ROWS, {"table"}),
    "thead": (_PARTS, {"table"}), "tbody": (_PARTS, {"table"}), "tfoot": (_PARTS, {"table"}),
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option", "optgroup"}, {"select", "datalist"}),
}


class _BlockReader(HTMLParser):
    """Cuts a page into blocks, and keeps what surrounds each one."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.marks: list[_Mark] = []
        self._open: list[_Open] = [_Open("", False, False, False)]
        self._parts: list[str] = []
        self._link_words = 0

    def end_block(self) -> None:
        words = "".join(self._parts).split()
        if words:
            here = self._open[-1]
            self.blocks.append(Block(" ".join(words), len(words), self._link_words, False, here.article))
        self._parts, self._link_words = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            self._close_implied(tag)
        if tag not in HEAD_ELEMENTS:
            self._close_head(anywhere=tag == "body")
        if tag in VOID:
            return
        above = self._open[-1]
        mark = self._marked(tag, attrs, above)
        if mark:
            self.marks.append(mark)
        article = above.article or tag in ("article", "main")
        self._open.append(_Open(tag, above.unseen or tag in UNSEEN, article, above.link or tag == "a", mark))

    def _marked(self, tag: str, attrs: list[tuple[str, str | None]], above: _Open) -> _Mark | None:
        """Whether an element's kind or names tell that it holds no main text."""
        at = len(self.blocks)
        if tag in ("html", "body"):
            return None
        if tag in FRAMES and not (tag == "header" and above.article):
            return _Mark(True, at)
        names = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
        if tag in ("article", "main"):
            return _Mark(True, at) if READERS.intersection(names.split()) else None
        names = TOPIC_NAMES.sub("", STATE_NAMES.sub("", names))
        found = [(name, word[0]) for name in names.split() for word in SIDE_WORDS.finditer(name)]
        if any(name == word or word not in LAYOUT_WORDS for name, word in found):
            return _Mark(True, at)
        if not above.article and PAGE_HEADER.search(names):
            return _Mark(True, at)
        return _Mark(False, at) if found or tag in FORMS else None

    def _close(self, at: int) -> None:
        """End the open elements from a place on."""
        for element in self._open[at:]:
            if element.mark:
                element.mark.end = len(self.blocks)
        del self._open[at:]

    def end_page(self) -> None:
        self.end_block()
        self._close(1)

    def _close_head(self, anywhere: bool = False) -> None:
        """End a head whose end tag was left out."""
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag == "head":
                self._close(at)
                return
            if not anywhere:
                return

    def _close_implied(self, tag: str) -> None:
        """End what ends when ``tag`` begins: an open item, cell or row, and any paragraph."""
        ended, beyond = ENDED_BY.get(tag, (set(), set()))
        first = None
        for at in range(len(self._open) - 1, 0, -1):
            name = self._open[at].tag
            if name in ended:
                first = at
            elif name in beyond or not beyond and name not in INLINE:
                if name == "p":
                    first = at
                break
        if first:
            self._close(first)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag == tag:
                self._close(at)
                return
            if tag in INLINE and self._open[at].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._close_head()
        here = self._open[-1]
        if not here.unseen:
            self._parts.append(data)
            if here.link:
                self._link_words += len(data.split())


def _mark_sides(blocks: list[Block], marks: list[_Mark]) -> None:
    """Tell which blocks stand in marked elements.

    When hardly any text stands outside, the largest element whose mark is not
    certain must be a wrapper around the main text, and its mark doesn't count."""
    text = np.array([b.words - b.link_words for b in blocks])
    around = np.zeros(len(blocks), int)
    barred = np.zeros(len(blocks), bool)
    for mark in marks:
        around[mark.begin : mark.end] += 1
        barred[mark.begin : mark.end] |= mark.certain
    free = np.concatenate([[0], np.cumsum(np.where(barred, 0, text))])
    unsure = sorted((m for m in marks if not m.certain), key=lambda m: (free[m.begin] - free[m.end], m.begin - m.end))
    for mark in unsure:
        outside = text[around == 0].sum()
        if outside > FEW_WORDS or free[mark.end] - free[mark.begin] <= outside:
            break
        around[mark.begin : mark.end] -= 1
    for block, count in zip(blocks, around.tolist(), strict=True):
        block.side = count > 0


def page_blocks(html: str) -> list[Block]:
    reader = _BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_page()
    _mark_sides(reader.blocks, reader.marks)
    return reader.blocks


# An article has a header of its own, with its title.
PAGE_HEADER = re.compile(r"(?<![a-z])(header|masthead)(?![a-z])")

FEATURES = ("side", "article", "words", "links", "words_before", "links_before", "words_after", "links_after")


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row of FEATURES for each block; beyond the page's ends there are no words."""
    own = np.array([(b.words, b.link_words / b.words) for b in blocks], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    marks = np.array([(b.side, b.article) for b in blocks], float).reshape(-1, 2)
    return np.hstack([marks, own, around[:-2], around[2:]])


# Made-up blocks to train on: main text or not, then the features in order.
LABELLED_BLOCKS = """
main side article words links  before      after
1    0    1       9     0      0   0       60  0
1    0    1       60    0      9   0       45  0
1    0    1       45    0.05   60  0       2   0
1    0    1       2     0      45  0       80  0
1    0    1       1     0      12  0       3   0
1    0    1       3     0      1   0       0   0
1    0    1       80    0.1    2   0       6   1
1    0    1       12    0.3    80  0       90  0
1    0    1       25    0      6   1       4   0
1    0    1       5     0      3   1       30  0
1    0    1       7     0      5   0.2     5   1
1    0    0       70    0      8   0       55  0
1    0    0       55    0.1    70  0       20  0
1    0    0       20    0      55  0       3   1
1    0    0       8     0      2   1       70  0
1    0    0       6     0      40  0       65  0
1    0    0       16    0.1    0   0       0   0
1    0    0       2     0      40  0       60  0
1    0    0       1     0      50  0       12  0
1    0    0       3     0      70  0       5   0
1    0    0       30    0      5   1       5   1
1    0    0       120   0.2    4   0       4   0
1    0    1       6     1      50  0       40  0
1    0    1       3     1      30  0       25  0
0    0    1       4     1      3   1       5   1
0    0    1       5     1      4   1       0   0
0    0    1       8     0.9    5   1       6   1
0    0    0       1     1      1   1       1   1
0    0    0       2     1      0   0       2   1
0    0    0       6     1      2   1       5   1
0    0    0       3     1      6   1       40  0
0    0    0       12    0.8    4   1       3   1
0    0    0       3     0      2   1       2   1
0    0    0       4     0      1   1       3   1
0    1    0       1     1      1   1       1   1
0    1    0       1     1      0   0       1   1
0    1    0       10    0      1   1       9   0
0    1    0       60    0      9   0       50  0
0    1    0       30    0.1    60  0       2   1
0    1    0       9     0      70  0       0   0
0    1    0       4     0      6   0       12  0
0    1    1       15    0      50  0       20  0
0    1    1       40    0      15  0       35  0
0    1    1       3     1      40  0       8   0
0    1    1       90    0.1    12  0       70  0
0    1    1       2     0      90  0       0   0
"""


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of LABELLED_BLOCKS."""
    rows = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()[1:]], float)
    return rows[:, 1:], rows[:, 0].astype(int)


@dataclass
class Tree:
    """A decision tree: rows with ``feature`` up to ``limit`` go to ``low``."""

    main: bool
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = field(default=None, repr=False)
    high: Tree | None = field(default=None, repr=False)

    def choose(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(rows), self.main)
        return np.where(rows[:, self.feature] <= self.limit, self.low.choose(rows), self.high.choose(rows))


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Tree:
    """Split by the lowest Gini impurity until the labels agree."""
    main = bool(2 * labels.sum() >= len(labels))
    if depth == 0 or labels.min() == labels.max():
        return Tree(main)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            sides = labels[rows[:, feature] <= limit], labels[rows[:, feature] > limit]
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
            best = min(best, (impurity, feature, float(limit)))
    if best[0] == np.inf:
        return Tree(main)
    low = rows[:, best[1]] <= best[2]
    return Tree(main, best[1], best[2], grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1))


def main_text(html: str | None, tree: Tree) -> str:
    """The main blocks of a page, in page order, joined by line ends."""
    blocks = page_blocks(html or "")
    if not blocks:
        return ""
    chosen = tree.choose(block_features(blocks))
    return "\n".join(b.text for b, main in zip(blocks, chosen, strict=True) if main)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page.

    A page without main text, or with NULL html, has an empty text. Whole pages
    are read, closed properly or not. An empty table gives an empty result.
    """
    tree = grow_tree(*labelled_blocks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), tree) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            columns.append(pa.array([len(t) for t in texts], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {kind}, url string, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)
