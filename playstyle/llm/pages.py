"""Extract the main text of web pages by classifying their text blocks.

A page becomes a flat list of text blocks.  Each block is described by its number of
words and the share of them inside links, by the same of its two neighbours, and by
the kind of region it stands in.  A decision tree trained on a small table of
labelled blocks tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never text of the page, each with what ends it.
RAW = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>" + (rf"|(?=<{name}[\s/>])" if name in ("button", "select") else ""), re.IGNORECASE)
    for name in "script style noscript template textarea title svg iframe select button object annotation annotation-xml".split()
}
#: Raw elements that reach to the end of the page if nothing closes them; of others only the tag is skipped then.
CODE = frozenset(("script", "style"))
#: Raw elements that a slash at the end of their tag closes.
FOREIGN = frozenset(("svg", "annotation", "annotation-xml"))
#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Block elements that may stay open without holding others of their kind.
LOOSE = frozenset("p li dt dd tr td th option hr".split())

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(?:/[a-z!?]|([a-z!?][^\s/>]*))[^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

CHROME_TAGS = frozenset("nav aside footer menu dialog fieldset search".split())
#: Words in class names, ids and roles that mark what surrounds the main text.
CHROME = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies copyright dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager"
    " pagination popup promo promotion recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe"
    " subscription teaser toolbar widget".split()
)
#: Those of them that also name the layout of a wrapper around the whole page, as in "right-sidebar".
LAYOUT = frozenset("ads banner breadcrumb breadcrumbs footer header menu nav navbar navigation search share sidebar social toolbar".split())
#: Words that mark the main text.
MAIN = frozenset("article body content entry main post story text".split())
#: The page's header is chrome; a header inside the main text holds its title.
HEADERS = frozenset(("header",))

FEATURES = (
    "words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
    "in_chrome", "in_main", "page_has_main",
)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    chrome: bool
    main: bool


class Region(NamedTuple):
    """Where a block stands."""

    chrome: bool = False
    #: The innermost element around it that is chrome or a wrapper of the page, by its number; 0 for none.
    sign: int = 0
    main: bool = False


def _region(tag: str, attributes: str, around: Region, number: int) -> Region:
    """The region inside an element, which gets ``number`` if it may be chrome or a wrapper."""
    if tag in ("html", "body"):
        return around
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    words = set(re.split(r"\W+", tag))
    for name in ("class", "id", "role"):
        words.update(p.lower() for p in _PARTS.findall(named.get(name, "")))
    hidden = named.get("hidden", "false").lower() != "false" or _NO_DISPLAY.search(named.get("style", ""))
    signs = words & CHROME | (set() if around.main else words & HEADERS)
    if tag == "main":
        around, signs = Region(), set()
    elif tag == "article":
        around, signs = around._replace(sign=0), signs - LAYOUT
    if hidden or tag in CHROME_TAGS or tag in HEADERS and signs or signs - LAYOUT:
        return around._replace(chrome=True)
    if signs or tag == "form":
        return around._replace(sign=number)
    return around._replace(main=around.main or bool(words & MAIN))


def _wrappers(blocks: list[Block], signs: list[int], outer: list[int]) -> set[int]:
    """The numbers of elements that wrap the page, and 0.

    ``signs`` has the number around each block, ``outer`` the number around each number.
    If all text that is neither chrome nor a link stands in such elements, the one with
    the most text is a wrapper, like those around it.
    """
    plain = [0 if b.chrome else b.words - b.linked for b in blocks]
    found = {0}
    while not any(n > 0 and s in found for n, s in zip(plain, signs, strict=True)):
        held = [0] * len(outer)
        for n, s in zip(plain, signs, strict=True):
            held[s] += n
        for s in range(len(outer) - 1, 0, -1):
            held[outer[s]] += held[s]
        widest = max((s for s in range(len(outer)) if s not in found), key=lambda s: (held[s], s), default=0)
        if not held[widest]:
            break
        while widest not in found:
            found.add(widest)
            widest = outer[widest]
    return found


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with white space folded and character references decoded."""
    blocks: list[Block] = []
    stack: list[tuple[str, Region]] = []
    is_open: Counter[str] = Counter()
    region, linked = Region(), False
    signs: list[int] = []
    outer = [0]
    parts: list[tuple[str, bool]] = []

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
            if text:
                in_links = sum(len(p.split()) for p, link in parts if link)
                blocks.append(Block(text, text.count(" ") + 1, in_links, region.chrome, region.main))
                signs.append(region.sign)
            parts.clear()

    at = 0
    unclosed: set[str] = set()
    while token := _TOKEN.search(page, at):
        if token.start() > at:
            parts.append((page[at : token.start()], linked))
        at = token.end()
        raw = "" if token[1] else (token[2] or token[4] or "").lower()
        if raw in RAW and raw not in unclosed and not (raw in FOREIGN and token[0].endswith("/>")):
            if end := RAW[raw].search(page, at):
                at = end.end()
            elif raw in CODE:
                at = len(page)
            else:
                unclosed.add(raw)
            continue
        if token[2] is None:
            continue
        closes, tag = bool(token[1]), token[2].lower()
        if tag == "a":
            linked = not closes
        elif tag == "br":
            parts.append((" ", linked))
        elif tag in BLOCKS:
            flush()
            linked = False
            if not closes:
                if tag in LOOSE and stack and stack[-1][0] == tag:
                    region = stack.pop()[1]
                    is_open[tag] -= 1
                stack.append((tag, region))
                is_open[tag] += 1
                around, region = region, _region(tag, token[3], region, len(outer))
                if region.sign == len(outer):
                    outer.append(around.sign)
            elif is_open[tag]:
                while True:
                    name, region = stack.pop()
                    is_open[name] -= 1
                    if name == tag:
                        break
    parts.append((page[at:], linked))
    flush()
    if len(outer) > 1:
        wrappers = _wrappers(blocks, signs, outer)
        for block, sign in zip(blocks, signs, strict=True):
            block.chrome |= sign not in wrappers
    return blocks


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """A row of :data:`FEATURES` for each block."""
    own = [(float(b.words), min(1.0, b.linked / b.words)) for b in blocks]
    around = [(0.0, 0.0), *own, (0.0, 0.0)]
    has_main = float(any(b.main and not b.chrome for b in blocks))
    return [(*own[i], *around[i], *around[i + 2], float(b.chrome), float(b.main), has_main) for i, b in enumerate(blocks)]


#: Marks the blocks of main text in the labelled pages.
LABEL = "[+]"


def labelled_blocks(pages: str | None = None) -> list[tuple[float, list[float]]]:
    """(label, features) of each block in the labelled pages, by default those of the package."""
    if pages is None:
        pages = resources.files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    rows = []
    for page in pages.split("\n===\n"):
        labels = [float(b.text.startswith(LABEL)) for b in text_blocks(page)]
        rows += [(label, list(f)) for label, f in zip(labels, features(text_blocks(page.replace(LABEL, ""))), strict=True)]
    return rows


#: A leaf is whether its blocks are main text; a node is (feature, threshold, below or equal, above).
Tree = bool | tuple[int, float, "Tree", "Tree"]


def train_tree(spark: SparkSession, rows: list[tuple[float, list[float]]], max_depth: int = 5) -> Tree:
    """Fit a decision tree to labelled blocks."""
    table = spark.createDataFrame(rows, "label double, features array<double>").coalesce(1)
    model = DecisionTreeClassifier(maxDepth=max_depth, seed=1).fit(table.select("label", array_to_vector("features").alias("features")))
    return _read_tree(iter(model.toDebugString.splitlines()[1:]))


def _read_tree(lines: Iterator[str]) -> Tree:
    """The tree in a model's description, which lists nodes depth first."""
    line = next(lines)
    if "Predict" in line:
        return float(line.split(":")[1]) > 0.5
    feature, threshold = re.search(r"feature (\d+) <= ([-\d.E]+)", line).groups()
    below = _read_tree(lines)
    next(lines)  # the matching Else
    return int(feature), float(threshold), below, _read_tree(lines)


def is_main(tree: Tree, block: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, below, above = tree
        tree = below if block[feature] <= threshold else above
    return tree


def main_text(page: str | None, tree: Tree) -> str:
    blocks = text_blocks(page or "")
    return "\n".join(b.text for b, f in zip(blocks, features(blocks), strict=True) if is_main(tree, f))


def extract_text(pages: DataFrame, tree: Tree | None = None, source: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with column ``text``: the main text of ``source``, one block on each line.

    ``tree`` defaults to one trained on the package's labelled pages.  Null and empty
    pages, and pages without main text, give an empty text; broken markup is read as
    far as it makes sense; repeated rows repeat; an empty table stays empty; a column
    named like the new one is replaced.
    """
    if tree is None:
        tree = train_tree(pages.sparkSession, labelled_blocks())

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, tree)).astype(object)

    return pages.withColumn(text, extract(F.col(source)))
