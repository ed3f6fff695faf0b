"""Main text of web pages, chosen block by block with shallow text features.

A page is cut into flat blocks of text.  Each block is described by its words, the share of
them in links, the same two figures of its neighbours, and the kind of page region it stands
in.  A decision tree trained on a small labelled table tells article text from the rest.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*>", re.S)
_LEADING_ZEROS = re.compile("&#0+(?=[0-9])")
# Numbers beyond all characters; they stand for the replacement character, as any such number does.
_LONG_REFERENCE = re.compile("&#[0-9]{8,}")
# Elements whose content is never text of the page.
_OPAQUE = "script style noscript template title textarea select option button svg iframe object head".split()
_OPAQUE_END = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in _OPAQUE}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp "
              "small span strike strong sub sup time tt u var wbr".split())
_REGIONS = set("address article aside blockquote body center details dialog div dl fieldset figure footer form header "
               "main menu nav ol section table td th ul".split())
_CONTENT_TAGS = {"article", "main"}
_OTHER_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
# Words in an element's class, id or role that mark a region as not being the article.
_OTHER_NAMES = re.compile(
    r"(?:^|[\s\"'=_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|comments?|"
    r"commentlist|disqus|replies|respond|sidebar|side|widgets?|nav\w*|menus?|breadcrumbs?|pagination|pager|footer|header|"
    r"masthead|topbar|toolbar|share|sharing|social|related|recommended|newsletter|subscribe|subscription|signup|login|search|"
    r"complementary|contentinfo|hidden)(?=$|[\s\"'_-])", re.I)
# Words that stand beside those in the name of such a region.  Inside an article, where a section can be
# called "related-work" or "search-history", a region is foreign only if its name holds nothing else.
_HELPING_NAMES = set("area articles bar block box buttons button container content form icons items link links list section "
                     "posts reading stories unit widget wrapper".split())
_NAMING = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
ARTICLE, UNMARKED, OTHER = 1, 0, -1

# Labelled pages: for each block its region, words, words in links, and 1 for main text.
# The figures are made up after common layouts: news, blogs, forums, shops and plain old pages.
LABELLED_PAGES = [
    [(OTHER, 6, 6, 0), (OTHER, 1, 1, 0), (OTHER, 12, 0, 0), (ARTICLE, 9, 0, 1), (ARTICLE, 60, 2, 1), (ARTICLE, 2, 0, 1),
     (ARTICLE, 110, 0, 1), (ARTICLE, 1, 0, 1), (OTHER, 14, 1, 0)],
    [(OTHER, 2, 2, 0), (OTHER, 40, 0, 0), (ARTICLE, 7, 7, 1), (ARTICLE, 35, 0, 1), (ARTICLE, 4, 0, 1), (ARTICLE, 80, 20, 1),
     (ARTICLE, 12, 0, 1), (OTHER, 90, 0, 0), (OTHER, 25, 0, 0), (OTHER, 5, 3, 0)],
    [(UNMARKED, 1, 1, 0), (UNMARKED, 2, 2, 0), (UNMARKED, 1, 1, 0), (UNMARKED, 8, 0, 1), (UNMARKED, 75, 3, 1),
     (UNMARKED, 50, 0, 1), (UNMARKED, 14, 0, 1), (UNMARKED, 90, 5, 1), (UNMARKED, 3, 3, 0), (UNMARKED, 4, 4, 0), (UNMARKED, 2, 2, 0)],
    [(UNMARKED, 3, 3, 0), (UNMARKED, 5, 5, 0), (UNMARKED, 40, 0, 1), (UNMARKED, 6, 0, 1), (UNMARKED, 30, 1, 1), (UNMARKED, 2, 0, 1),
     (UNMARKED, 25, 0, 1), (UNMARKED, 9, 9, 0), (UNMARKED, 6, 6, 0), (OTHER, 11, 0, 0)],
    [(OTHER, 3, 3, 0), (ARTICLE, 5, 0, 1), (ARTICLE, 3, 0, 1), (ARTICLE, 45, 45, 0), (ARTICLE, 8, 8, 0), (ARTICLE, 7, 7, 0), (OTHER, 7, 0, 0)],
    [(OTHER, 20, 0, 0), (OTHER, 150, 10, 0), (UNMARKED, 10, 0, 1), (UNMARKED, 120, 0, 1), (OTHER, 1, 0, 0), (OTHER, 60, 0, 0)],
]


# Regions that name a part of the layout; one that holds most of a page's words is a wrapper around the article.
_LAYOUT_NAMES = re.compile(r"(?:^|[\s\"'=_-])(?:sidebar|side|header|share|sharing|social|banner|toolbar|topbar)(?=$|[\s\"'_-])", re.I)
# The heading of an article, as in class="entry-header".
_OWN_HEADER = re.compile(r"(?<![\w-])(?:entry|post|article|story|content)[_-]+header(?![\w-])", re.I)


def _names_other_region(name: str) -> bool:
    """Whether every word of a class, id or role speaks of something that is not the article."""
    parts = [part for part in re.split("[_-]+", name.lower()) if part]
    known = [part for part in parts if _OTHER_NAMES.fullmatch(part)]
    return bool(known) and all(part in _HELPING_NAMES for part in parts if part not in known)


def _unescaped(text: str) -> str:
    """The text with its character references decoded, however many digits they have."""
    return unescape(_LONG_REFERENCE.sub("&#9999999", _LEADING_ZEROS.sub("&#", text)))


class _Element:
    """An open region of a page: its tag, what its class, id and role say, and the words in it."""

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        self.tag, self.parent, self.words, self.own_words = tag, parent, 0, 0
        naming = " ".join(_NAMING.findall(attributes)) if "=" in attributes and tag != "body" else ""
        self.own_header = bool(naming and _OWN_HEADER.search(naming))
        naming = _OWN_HEADER.sub("", naming) if self.own_header else naming
        self.named = bool(naming and _OTHER_NAMES.search(naming))
        self.foreign_in_article = self.named and any(_names_other_region(name) for name in re.findall(r"[\w-]+", naming))
        self.layout = self.named and bool(_LAYOUT_NAMES.search(naming))
        self.wrapper, self.region = False, UNMARKED

    def settle(self) -> None:
        outer = self.parent.region if self.parent else UNMARKED
        named = self.foreign_in_article if outer == ARTICLE else self.named
        if not self.wrapper and (named or self.tag in _OTHER_TAGS):
            self.region = OTHER
        elif self.tag in _CONTENT_TAGS and outer != OTHER:
            self.region = ARTICLE
        else:
            self.region = OTHER if self.tag == "header" and outer == UNMARKED and not (self.own_header or self.wrapper) else outer


def _settle_regions(elements: list[_Element]) -> None:
    """Find the region of every element, parents first, and ignore the names of those around the article.

    The article is the page's <main>, or else its longest <article> if that has more words than
    the text outside all marked regions.
    """
    for element in elements:
        element.own_words = element.words
    for element in reversed(elements[1:]):
        element.parent.words += element.words
    for element in elements:
        element.wrapper = element.layout and 2 * element.words > elements[0].words
        element.settle()
    inner = [e for e in elements if e.tag == "main"] or [e for e in elements if e.tag == "article"]
    if not inner or any(e.region == ARTICLE for e in elements):
        return
    article = max(inner, key=lambda e: e.words)
    unmarked = sum(e.own_words for e in elements if e.region == UNMARKED)
    if article.tag == "main" or article.words > unmarked:
        while article := article.parent:
            article.wrapper = True
        for element in elements:
            element.settle()


def page_blocks(html: str | None) -> list[tuple[int, int, int, str]]:
    """Blocks of a page in order: region, words, words in links, text.

    Character references are decoded and white space becomes single spaces.  Scripts, styles,
    comments and the like are skipped, to the end of the page if they are not closed.
    """
    html, blocks = html or "", []
    elements = [_Element("", "", None)]
    open_regions = elements[:]
    parts: list[str] = []
    linked, in_link, position = 0, False, 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            parts.append(_unescaped(piece) if "&" in piece else piece)
            linked += len(parts[-1].split()) if in_link else 0

    def close_block() -> None:
        nonlocal linked
        if words := "".join(parts).split():
            open_regions[-1].words += len(words)
            blocks.append((open_regions[-1], len(words), min(linked, len(words)), " ".join(words)))
        parts.clear()
        linked = 0

    while tag := _TAG.search(html, position):
        add(html[position : tag.start()])
        position = tag.end()
        if not (name := (tag["name"] or "").lower()):
            continue
        if name in _OPAQUE_END:
            if not tag["end"] and not tag["rest"].endswith("/"):
                end = _OPAQUE_END[name].search(html, position)
                position = end.end() if end else len(html)
        elif name == "a":
            in_link = not tag["end"]
        elif name == "br":
            parts.append(" ")
        elif name not in _INLINE:
            close_block()
            in_link = False
            if name in _REGIONS and not tag["end"]:
                open_regions.append(_Element(name, tag["rest"], open_regions[-1]))
                elements.append(open_regions[-1])
            elif name in _REGIONS and any(name == opened.tag for opened in open_regions):
                while open_regions.pop().tag != name:
                    pass
    add(html[position:])
    close_block()
    _settle_regions(elements)
    return [(element.region, *rest) for element, *rest in blocks]


def block_features(blocks: list[tuple]) -> np.ndarray:
    """Region, words and link density of each block, and the latter two of the blocks around it."""
    own = np.array([(region, words, linked / words) for region, words, linked, _ in blocks], float).reshape(-1, 3)
    around = np.vstack([np.zeros((1, 3)), own, np.zeros((1, 3))])
    return np.hstack([own, around[:-2, 1:], around[2:, 1:]])


def train_tree(features: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | float:
    """A decision tree by Gini impurity: (feature, limit, tree up to it, tree above it), or the share of label 1."""
    if depth == 0 or len(set(labels)) < 2:
        return float(labels.mean())
    best = None
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, feature] <= limit
            impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit), low
    if best is None:
        return float(labels.mean())
    _, feature, limit, low = best
    return feature, limit, train_tree(features[low], labels[low], depth - 1), train_tree(features[~low], labels[~low], depth - 1)


def train_block_tree(pages: list[list[tuple[int, int, int, int]]] = LABELLED_PAGES) -> tuple | float:
    return train_tree(np.vstack([block_features(page) for page in pages]), np.array([block[3] for page in pages for block in page]))


def _share(tree: tuple | float, features: np.ndarray) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def extract_main_text(html: str | None, tree: tuple | float) -> str:
    """The blocks that the tree takes for main text, an empty line between them; "" if there are none."""
    blocks = page_blocks(html)
    return "\n\n".join(block[3] for block, features in zip(blocks, block_features(blocks)) if _share(tree, features) >= 0.5)


def main_text(html: Column) -> Column:
    """Main text of a page's html; an empty string for null, empty or text-free pages."""
    tree = train_block_tree()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([extract_main_text(page, tree) for page in pages], dtype=object)

    return extract(html)
