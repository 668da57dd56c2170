"""Main text of web pages, from flat text blocks and a decision tree.

A page is read as a flat list of text blocks, each with its number of words, the share of them in
links, the same of the blocks before and after it, and what encloses it. A small decision tree
decides which blocks belong to the article. It is grown from a short table of labelled blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from velomon.llm.hashing import slices, small_batches
from velomon.sources.tables import read_table

#: Elements whose content is never text of the page, up to their end tag.
_OPAQUE = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b[^>]*+(?:\Z|>.*?(?:</\1\s*>|\Z))", re.I | re.S)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""")
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold what surrounds an article.
_AROUND = frozenset("nav header footer aside form menu dialog button fieldset".split())
#: Words in class, id and role that name such parts.
_AROUND_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs byline captcha comment comments consent cookie cookies copyright "
    "disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination paywall "
    "popup promo promoted promotion recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription tags toolbar widget widgets".split())
_ARTICLE_NAMES = frozenset("article post entry story main content".split())
#: Words that turn a name into a remark on something else, as in "has-sidebar" or "ad-free".
_REMARKS = frozenset("has have no non not with without free off hide hidden".split())


class Block(NamedTuple):
    text: str
    words: int
    link_share: float
    around: bool
    article: bool
    heading: bool


def _part_names(attributes: str) -> set[str]:
    """Words of the names that say what an element is."""
    names = (name for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split())
    words = (set(re.split(r"[^a-z]+", name)) for name in names)
    return set().union(*(w for w in words if not w & _REMARKS))


def text_blocks(page: str) -> list[Block]:
    """Texts between block-level tags, in page order. Unclosed and stray tags are tolerated.

    The first article element of a page is taken for its article also where names of an element around it
    sound like a surrounding part. Later ones in such parts are comments or teasers.
    """
    page = _OPAQUE.sub(" ", page)
    blocks: list[Block] = []
    open_: list[tuple[str, bool, bool]] = []  # name, around, article
    n_open: Counter[str] = Counter()
    article_seen = False
    parts: list[str] = []
    linked = links = 0
    heading = False

    def close_block() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            around, article = (open_[-1][1], open_[-1][2]) if open_ else (False, False)
            blocks.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), around, article, heading))
        parts.clear()
        linked = 0

    at = 0
    # Behind the last ">" no tag ends; looking for an end from each "<" there would take quadratic time.
    for tag in _TAG.finditer(page, 0, page.rfind(">") + 1):
        piece = page[at:tag.start()]
        at = tag.end()
        if piece:
            parts.append(piece)
            if links:
                linked += len(piece.split())
        end, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name == "a":
            links = 0 if end else 1
        if name in _INLINE:
            continue
        close_block()
        if name in _VOID:
            continue
        heading = not end and name in ("h1", "h2", "h3", "h4", "h5", "h6")
        if end:
            while n_open[name]:
                closed = open_.pop()[0]
                n_open[closed] -= 1
                if closed == name:
                    break
            continue
        while open_ and (open_[-1][0] == "p" or name == open_[-1][0] == "li"):
            n_open[open_.pop()[0]] -= 1
        around, article = (open_[-1][1], open_[-1][2]) if open_ else (False, False)
        if name == "article" and not article_seen:
            article_seen = True
            around = any(outer in _AROUND for outer, _, _ in open_)
        if attributes:
            named = _part_names(attributes)
            around |= bool(_HIDDEN.search(attributes)) or name not in ("html", "body", "main", "article") and bool(
                (named & _AROUND_NAMES) - ({"header"} if named & _ARTICLE_NAMES else set()))
        else:
            named = set()
        around |= name in _AROUND and not (name == "header" and article)
        article |= name in ("article", "main") or bool(named & _ARTICLE_NAMES)
        open_.append((name, around, article))
        n_open[name] += 1
    parts.append(page[at:])
    close_block()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Words and link share of each block and both neighbours, and what encloses it."""
    own = np.array([(b.words, b.link_share) for b in blocks], float).reshape(-1, 2)
    padded = np.vstack(([[0, 0]], own, [[0, 0]]))
    page = np.full(len(blocks), any(b.article for b in blocks))
    return np.column_stack((own, padded[:-2], padded[2:], [(b.around, b.article, b.heading) for b in blocks] or np.zeros((0, 3)), page))


#: Labelled blocks: words, link share, both of the block before, both of the block after, inside a
#: surrounding part, inside an article, heading, page with a marked article; 1 for main text.
LABELLED_BLOCKS = (
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0, 1, 0), (2, 1.0, 1, 1.0, 2, 1.0, 1, 0, 0, 0, 0), (9, 0.0, 1, 1.0, 8, 0.0, 1, 0, 0, 1, 0),
    (40, 0.0, 2, 1.0, 60, 0.0, 1, 0, 0, 1, 0), (25, 0.0, 90, 0.0, 0, 0.0, 1, 1, 0, 1, 0), (120, 0.1, 60, 0.0, 30, 0.0, 1, 1, 0, 1, 0),
    (7, 0.3, 50, 0.0, 0, 0.0, 1, 0, 0, 0, 0), (4, 0.0, 12, 0.0, 3, 0.0, 1, 1, 1, 1, 0), (60, 0.0, 50, 0.0, 40, 0.0, 1, 0, 0, 0, 0),
    (8, 0.0, 9, 0.0, 45, 0.0, 0, 1, 1, 1, 1), (45, 0.0, 8, 0.0, 70, 0.0, 0, 1, 0, 1, 1), (1, 0.0, 70, 0.0, 1, 0.0, 0, 1, 0, 1, 1),
    (2, 0.0, 1, 0.0, 33, 0.0, 0, 1, 0, 1, 1), (90, 0.2, 33, 0.0, 12, 0.0, 0, 1, 0, 1, 1), (12, 1.0, 90, 0.0, 40, 0.0, 0, 1, 0, 1, 1),
    (5, 0.0, 3, 1.0, 0, 0.0, 0, 1, 0, 1, 1), (300, 0.0, 0, 0.0, 0, 0.0, 0, 1, 0, 1, 1), (1, 1.0, 25, 0.0, 30, 0.0, 0, 1, 0, 1, 1),
    (6, 0.0, 1, 1.0, 8, 0.0, 0, 0, 0, 1, 0), (30, 0.0, 90, 0.0, 5, 0.0, 0, 0, 0, 1, 0), (3, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0, 1, 0), (75, 0.0, 2, 1.0, 9, 0.0, 0, 0, 0, 1, 0),
    (2, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0, 0, 0), (1, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0, 0, 0), (3, 0.9, 1, 1.0, 7, 0.0, 0, 0, 0, 0, 0), (10, 0.8, 4, 1.0, 60, 0.0, 0, 0, 0, 0, 0),
    (14, 0.7, 50, 0.0, 6, 1.0, 0, 0, 0, 0, 0), (7, 0.0, 2, 1.0, 50, 0.0, 0, 0, 1, 0, 1), (50, 0.0, 7, 0.0, 80, 0.1, 0, 0, 0, 0, 1), (80, 0.1, 50, 0.0, 4, 0.0, 0, 0, 0, 0, 1),
    (4, 0.0, 80, 0.1, 35, 0.0, 0, 0, 0, 0, 1), (35, 0.0, 4, 0.0, 3, 1.0, 0, 0, 0, 0, 1), (20, 0.3, 35, 0.0, 0, 0.0, 0, 0, 0, 0, 1), (1, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0, 0, 1),
    # Lists of links inside an article lead to other pages; a single link between paragraphs belongs to the article.
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 1, 0, 1, 0), (3, 1.0, 40, 0.0, 2, 1.0, 0, 1, 0, 1, 0), (2, 1.0, 3, 1.0, 45, 0.0, 0, 1, 0, 1, 0), (1, 1.0, 1, 1.0, 0, 0.0, 0, 1, 0, 1, 0),
    (6, 1.0, 5, 1.0, 7, 1.0, 0, 1, 0, 1, 0), (4, 1.0, 20, 0.0, 6, 1.0, 0, 1, 0, 1, 0), (9, 0.9, 4, 1.0, 60, 0.0, 0, 1, 0, 1, 0), (5, 1.0, 35, 0.0, 28, 0.0, 0, 1, 0, 1, 1),
    (40, 0.0, 3, 1.0, 30, 0.0, 0, 1, 0, 1, 1), (45, 0.0, 30, 0.0, 2, 1.0, 0, 1, 0, 1, 1), (5, 0.0, 20, 0.0, 3, 1.0, 0, 1, 0, 1, 1), (9, 0.0, 2, 1.0, 50, 0.0, 0, 1, 0, 1, 1),
    (70, 0.2, 4, 1.0, 5, 1.0, 0, 1, 0, 1, 1), (3, 0.0, 6, 1.0, 9, 1.0, 0, 1, 1, 1, 1), (15, 0.3, 1, 1.0, 0, 0.0, 0, 1, 0, 1, 1), (1, 0.0, 9, 1.0, 2, 1.0, 0, 1, 0, 1, 1),
    # Pages whose tags and names tell nothing: short texts beside links are notices and footers unless a long text follows.
    (7, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0, 0, 0), (12, 0.0, 1, 1.0, 3, 1.0, 0, 0, 0, 0, 0), (16, 0.0, 4, 1.0, 5, 0.0, 0, 0, 0, 0, 0), (5, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0, 0, 0),
    (9, 0.0, 2, 1.0, 0, 0.0, 0, 0, 0, 0, 0), (20, 0.0, 6, 1.0, 0, 0.0, 0, 0, 0, 0, 0), (6, 0.0, 5, 1.0, 8, 0.0, 0, 0, 0, 0, 0), (8, 0.0, 0, 0.0, 2, 1.0, 0, 0, 0, 0, 0),
    (14, 0.0, 0, 0.0, 1, 1.0, 0, 0, 0, 0, 0), (4, 0.0, 3, 0.0, 2, 1.0, 0, 0, 0, 0, 0), (11, 0.0, 3, 1.0, 4, 1.0, 0, 0, 0, 0, 0), (3, 0.0, 1, 1.0, 1, 1.0, 0, 0, 0, 0, 0),
    (8, 0.0, 2, 1.0, 40, 0.0, 0, 0, 0, 0, 1), (12, 0.0, 3, 1.0, 25, 0.0, 0, 0, 0, 0, 1), (5, 0.0, 1, 1.0, 60, 0.0, 0, 0, 1, 0, 1), (45, 0.0, 2, 1.0, 6, 0.0, 0, 0, 0, 0, 1),
    (60, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0, 0, 1), (50, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0, 0, 1), (6, 0.0, 45, 0.0, 2, 1.0, 0, 0, 0, 0, 1), (9, 0.0, 30, 0.0, 5, 0.0, 0, 0, 0, 0, 1),
    (7, 0.0, 9, 0.0, 8, 0.0, 0, 0, 0, 0, 1), (8, 0.0, 7, 0.0, 0, 0.0, 0, 0, 0, 0, 1), (30, 0.0, 0, 0.0, 28, 0.0, 0, 0, 0, 0, 1), (10, 0.0, 0, 0.0, 35, 0.0, 0, 0, 0, 0, 1),
    (2, 1.0, 7, 0.0, 3, 0.0, 0, 0, 0, 0, 0), (2, 1.0, 8, 0.0, 40, 0.0, 0, 0, 0, 0, 0), (4, 1.0, 60, 0.0, 8, 0.0, 0, 0, 0, 0, 0), (3, 1.0, 50, 0.0, 0, 0.0, 0, 0, 0, 0, 0),
    (12, 1.0, 45, 0.0, 50, 0.0, 0, 0, 0, 0, 0), (40, 0.9, 30, 0.0, 45, 0.0, 0, 0, 0, 0, 0), (30, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0, 0, 0), (3, 0.0, 2, 1.0, 30, 0.0, 0, 0, 0, 0, 1),
    (9, 0.0, 4, 0.0, 9, 0.0, 0, 0, 0, 0, 1), (6, 0.0, 6, 0.0, 3, 0.0, 0, 0, 0, 0, 1), (24, 0.0, 1, 0.0, 1, 0.0, 0, 0, 0, 0, 1), (4, 0.0, 4, 0.0, 14, 0.0, 0, 0, 0, 0, 1),
    (10, 0.0, 2, 0.0, 11, 0.0, 0, 0, 0, 0, 1), (12, 0.0, 3, 0.0, 0, 0.0, 0, 0, 0, 0, 1), (3, 0.0, 5, 0.0, 2, 0.0, 0, 0, 0, 0, 1), (2, 0.0, 3, 0.0, 4, 0.0, 0, 0, 0, 0, 1),
)
#: Yes-or-no features that the tree splits by first, since their meaning is certain: inside a surrounding
#: part, and page with a marked article. Words and links of a block and its neighbours decide the rest.
FIRST_SPLITS = (6, 9)


class Node(NamedTuple):
    """A test ``feature <= limit`` with the trees for yes and no, or a leaf's answer in ``yes``."""

    feature: int
    limit: float
    yes: Node | bool
    no: Node | None = None


def grow_tree(x: np.ndarray, label: np.ndarray, first: tuple[int, ...] = ()) -> Node:
    """A classification tree by Gini impurity, grown until its leaves are pure.

    It splits by the yes-or-no features in ``first`` before any other.
    """
    if len(set(label)) < 2:
        return Node(-1, 0.0, bool(label[0]))
    if first:
        low = x[:, first[0]] <= 0.5
        return Node(first[0], 0.5, grow_tree(x[low], label[low], first[1:]), grow_tree(x[~low], label[~low], first[1:]))
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.sum() * (p := label[part].mean()) * (1 - p) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit, low
    if best is None:
        return Node(-1, 0.0, bool(label.mean() >= 0.5))
    _, feature, limit, low = best
    return Node(feature, float(limit), grow_tree(x[low], label[low]), grow_tree(x[~low], label[~low]))


def page_tree() -> Node:
    """The tree of the labelled blocks."""
    table = np.array(LABELLED_BLOCKS)
    return grow_tree(table[:, :-1], table[:, -1].astype(int), FIRST_SPLITS)


def classify(tree: Node, x: np.ndarray) -> np.ndarray:
    if tree.feature < 0:
        return np.full(len(x), tree.yes)
    return np.where(x[:, tree.feature] <= tree.limit, classify(tree.yes, x), classify(tree.no, x))


def main_text(page: str | None, tree: Node) -> str:
    blocks = text_blocks(page or "")
    keep = classify(tree, block_features(blocks)) if blocks else ()
    return " ".join(b.text for b, kept in zip(blocks, keep) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the article of every page.

    ``pages`` has ``page_id long, url string, html string``; other columns are ignored. White space
    inside a block becomes one space, and blocks are joined by one. Null and empty pages, and pages
    without an article, have an empty text.
    """
    small_batches(pages)
    tree = page_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page, tree) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, table_dir, "pages"))
