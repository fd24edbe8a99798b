"""The main text of web pages: flat text blocks, told from boilerplate by a small decision tree.

A page is read once from its start to its end into blocks of text. The tree sees how many
words a block and its neighbours have, which share of them is linked, and what kind of
element surrounds them. It is trained on the labelled blocks beside this module.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrays import pieces

# What surrounds a block: the kinds of the labelled table.
BOILERPLATE, PLAIN, CONTENT, ARTICLE = -1, 0, 1, 2
KINDS = {"boilerplate": BOILERPLATE, "plain": PLAIN, "content": CONTENT, "article": ARTICLE}

# Elements whose content is never text of the page.
UNSEEN = frozenset("iframe noembed noframes noscript object script style svg template textarea title xmp".split())
# Elements that stand within a line of text; every other element begins and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Paragraph-like elements: blocks that surround nothing else.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 dt dd li tr td th option".split())
# Elements that are boilerplate with all they hold, and those in which an article may still begin.
ASIDE = frozenset("nav aside footer menu dialog button select".split())
FORMS = frozenset("form fieldset".split())
# Words in class, id and role that name boilerplate, and those that do so only outside of an article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice "
    "pagination paywall popup promo promotion recommended related replies respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription teaser teasers toolbar widget".split())
OUTER_WORDS = frozenset("header masthead topbar".split())
# Words that name the part of a page that holds the article, and the article itself.
CONTENT_WORDS = frozenset("content main".split())
ARTICLE_WORDS = frozenset("article post entry story".split())

_OPEN = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_REST_OF_TAG = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_NAMES = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|[\s"'/])hidden(?:$|[\s=/])|display\s*+:\s*+none""", re.IGNORECASE)
_END = {name: re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE) for name in UNSEEN}


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    kind: int


class _Element(NamedTuple):
    name: str
    kind: int
    final: bool
    in_link: bool


def _kind(name: str, attributes: str, around: _Element) -> tuple[int, bool]:
    """The kind of an element, and whether nothing inside can change it."""
    if around.final or name in ("html", "body"):
        return around.kind, around.final
    said: set[str] = set()
    for found in _NAMES.finditer(attributes):
        if found[1].lower() == "id" and name in LEAVES:  # an anchor, often made from the words of a heading
            continue
        for word in (found[2] or found[3] or found[4] or "").lower().split():
            parts = re.split(r"[-_]+", word)
            if parts[0] not in ("has", "with", "no", "without"):
                said.update(parts)
    if name == "main":
        return CONTENT, False
    if name in ASIDE or said & ASIDE_WORDS or _HIDDEN.search(attributes):
        return BOILERPLATE, True
    if name == "article" or said & ARTICLE_WORDS:
        return ARTICLE, False
    if said & CONTENT_WORDS:
        return max(CONTENT, around.kind), False
    if name in FORMS or around.kind < CONTENT and (name == "header" or said & OUTER_WORDS):
        return BOILERPLATE, False
    return around.kind, False


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space single.

    Works through the page once, whatever is left open or cut off; a tag that the page
    ends in is dropped with what follows it.
    """
    found: list[Block] = []
    parts: list[str] = []
    linked = 0
    in_link = False
    stack = [_Element("", PLAIN, False, False)]
    names: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            found.append(Block(" ".join(words), len(words), min(linked, len(words)), stack[-1].kind))
        parts.clear()
        linked = 0

    at = 0
    while True:
        tag = _OPEN.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        if text:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text.split()) if in_link else 0
        if not tag:
            break
        name = (tag[2] or "").lower()
        if not name:
            end = html.find("-->", tag.end() - 2) if tag[0] == "<!--" else html.find(">", tag.end())
            if end < 0:
                break
            at = end + (3 if tag[0] == "<!--" else 1)
            continue
        rest = _REST_OF_TAG.match(html, tag.end())
        if not rest:
            break
        at = rest.end()
        if name in UNSEEN and not tag[1]:
            end = None if rest[1].endswith("/") and name in ("svg", "object") else _END[name].search(html, at)
            if end:
                at = end.start()
            elif not rest[1].endswith("/"):
                break
            continue
        if name == "a":
            in_link = not tag[1]
        elif name == "br":
            parts.append(" ")
        if name in INLINE:
            continue
        close_block()
        if name in VOID:
            continue
        if tag[1]:
            while names[name]:
                closed = stack.pop()
                names[closed.name] -= 1
                in_link = closed.in_link
                if closed.name == name:
                    break
        else:
            if name in LEAVES and stack[-1].name in LEAVES:
                names[stack.pop().name] -= 1
            stack.append(_Element(name, *_kind(name, rest[1], stack[-1]), in_link))
            names[name] += 1
    close_block()
    return found


def features(pages: list[list[Block]]) -> np.ndarray:
    """One row per block: surroundings, how far they fall short of the best of the page, words and link density.

    Words and link density are those of the block, the one before and the one after it.
    """
    sizes = [len(page) for page in pages]
    flat = np.array([(block.words, block.linked, block.kind) for page in pages for block in page], float).reshape(-1, 3)
    page = np.repeat(np.arange(len(pages)), sizes)
    best = np.full(len(pages), PLAIN)
    np.maximum.at(best, page, flat[:, 2].astype(int))
    own = np.stack([flat[:, 0], flat[:, 1] / np.maximum(flat[:, 0], 1)], 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (page[1:] == page[:-1])[:, None]
    before[1:] = own[:-1] * same
    after[:-1] = own[1:] * same
    return np.column_stack([flat[:, 2], best[page] - flat[:, 2], own, before, after])


class Split(NamedTuple):
    """A node of the tree: rows up to `limit` in `feature` go to `low`; a leaf has only `value`."""

    value: bool
    feature: int = -1
    limit: float = 0.0
    low: Split | None = None
    high: Split | None = None


def grow(rows: np.ndarray, labels: np.ndarray, least: int = 2) -> Split:
    """A decision tree that splits where Gini impurity falls most; leaves keep at least `least` rows."""
    value = bool(labels.mean() >= 0.5)
    best = (2 * labels.mean() * (1 - labels.mean()) * len(labels) - 1e-9, -1, 0.0)
    for feature in range(rows.shape[1]):
        order = np.argsort(rows[:, feature], kind="stable")
        column, hits = rows[order, feature], np.cumsum(labels[order])
        below = np.arange(1, len(rows))
        above = len(rows) - below
        low, high = hits[:-1] / below, (hits[-1] - hits[:-1]) / above
        impurity = 2 * (low * (1 - low) * below + high * (1 - high) * above)
        impurity[(column[1:] == column[:-1]) | (below < least) | (above < least)] = np.inf
        if len(impurity) and impurity.min() < best[0]:
            cut = int(impurity.argmin())
            best = (float(impurity[cut]), feature, float(column[cut] + column[cut + 1]) / 2)
    _, feature, limit = best
    if feature < 0:
        return Split(value)
    low = rows[:, feature] <= limit
    return Split(value, feature, limit, grow(rows[low], labels[low], least), grow(rows[~low], labels[~low], least))


def is_main(tree: Split, rows: np.ndarray) -> np.ndarray:
    """Which rows the tree takes for main text."""
    if tree.feature < 0:
        return np.full(len(rows), tree.value)
    low = rows[:, tree.feature] <= tree.limit
    out = np.empty(len(rows), bool)
    out[low], out[~low] = is_main(tree.low, rows[low]), is_main(tree.high, rows[~low])
    return out


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the training table."""
    pages: list[list[Block]] = [[]]
    labels = []
    for line in Path(__file__).with_name("labelled_blocks.txt").read_text().splitlines():
        if not line:
            pages.append([])
        elif not line.startswith("#"):
            label, kind, words, linked = line.split()
            pages[-1].append(Block("", int(words), int(linked), KINDS[kind]))
            labels.append(label == "+")
    return features(pages), np.array(labels)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page: its main blocks in order, one a line.

    Null and empty pages, and pages without main text, have an empty text. Repeated pages
    are extracted each time. Other columns are not read.
    """
    tree = grow(*labelled_blocks())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in pieces(batches, "html"):
            found = [blocks(html or "") for html in rows.column("html").to_pylist()]
            kept = iter(is_main(tree, features(found)).tolist())
            texts = ["\n".join([block.text for block in page if next(kept)]) for page in found]
            yield pa.RecordBatch.from_arrays(
                [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.select("page_id", "url").dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
