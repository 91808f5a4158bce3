"""Main text of web pages by wrapper induction.

Pages of one host come from the same template. Every block of text has a place, the path of elements above it, and the
places of a page form a tree. The most common tree of a host is its wrapper. Trees that differ from it, by other class names
or additional elements, are aligned with it by simple tree matching, so that their texts count at the places they correspond
to. A text that stands at the same place on most of a host's pages while the articles change belongs to the template; all
others are content. Trees, places and texts are counted over all pages of the host.

Elements that say what they are (menus, footers, adverts, comments and the like) are cut beforehand, so changing adverts
and comments do not pass for content. A class or id says so only as a whole, and the article itself is never cut.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import stored

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
                    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody "
                    "tfoot thead tr ul").split())
DROPPED = frozenset(("aside button canvas datalist dialog footer head iframe input menu nav noscript object option "
                     "script select style svg template textarea title").split())
#: Classes, ids and roles that name something other than the article.
NAMES = frozenset(("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                   "contentinfo cookie cookies copyright discussion disqus footer login masthead menu modal nav navbar "
                   "navigation newsletter notice notices popup promo promoted recommended related replies reply respond "
                   "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
                   "ad-banner cookie-banner cookie-bar cookie-notice main-menu main-nav nav-menu page-footer page-header "
                   "related-articles related-posts share-buttons site-footer site-header site-nav social-links top-nav").split())

#: A text belongs to the template from this share of the pages with its place on, if there are enough of them.
_TEMPLATE_SHARE = 0.6
_LEAST_PAGES = 4
_MAX_BROADCAST_TEXTS = 1_000_000


class _Named:
    """An element named as something other than the article, and whether it is or holds an article or main element.

    What one holds, all named elements ``around`` it hold as well. Forms count as named: most are there to search, log in or
    reply, but some hold the whole page.
    """

    __slots__ = ("around", "article", "forms", "main")

    def __init__(self, around: _Named | None, form: bool) -> None:
        self.around, self.article, self.main = around, False, False
        self.forms = form and (around is None or around.forms)


class _Text(NamedTuple):
    text: str
    place: int
    main: bool


def _below(place: int, tag: str, names: str) -> int:
    """Place of an element under ``place``; numbers in its names differ from page to page and do not count."""
    return xxhash.xxh64_intdigest(f"{tag}.{re.sub('[0-9]+', '', names)}", place)


def _signed(place: int) -> int:
    return place - 2**64 if place >= 2**63 else place


class _Tree:
    """The places of a page as a tree of tags; children stand in the order in which they first appear."""

    def __init__(self, places: list[int], parents: list[int], tags: list[str]):
        self.tags = {0: "", **dict(zip(places, tags, strict=True))}
        self.children: dict[int, list[int]] = {place: [] for place in self.tags}
        for place, parent in zip(places, parents, strict=True):
            self.children[parent].append(place)


def match_trees(page: _Tree, wrapper: _Tree) -> dict[int, int]:
    """Places of ``page`` with those of ``wrapper`` they correspond to, by simple tree matching.

    Two nodes can match if their tags and their parents do; the order of children is kept, and as many nodes as possible
    are matched. Trees may be of any size and depth.
    """
    def nested(tree: _Tree, place: int) -> list[int]:
        return [child for child in tree.children[place] if tree.children[child]]

    # Pairs of nodes that could match, parents before their children. Only pairs that both have children need a table.
    pairs, tables = [(0, 0)], {}
    for a, b in pairs:
        inner = defaultdict(list)
        for y in nested(wrapper, b):
            inner[wrapper.tags[y]].append(y)
        pairs.extend((x, y) for x in nested(page, a) for y in inner.get(page.tags[x], ()))
    for a, b in reversed(pairs):
        ours, theirs = page.children[a], wrapper.children[b]
        tags = np.array([wrapper.tags[y] for y in theirs], object)
        parents = [(j, y) for j, y in enumerate(theirs) if wrapper.children[y]]
        table = np.zeros((len(ours) + 1, len(theirs) + 1), np.int32)
        for i, x in enumerate(ours):
            weights = (tags == page.tags[x]).astype(np.int32)
            if page.children[x]:
                for j, y in parents:
                    if weights[j]:
                        weights[j] += tables[x, y][-1, -1]
            table[i + 1, 1:] = np.maximum.accumulate(np.maximum(table[i, 1:], table[i, :-1] + weights))
        tables[a, b] = table
    found, waiting = {}, [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        found[a] = b
        if (a, b) not in tables:
            continue
        table, ours, theirs = tables[a, b], page.children[a], wrapper.children[b]
        i, j = len(ours), len(theirs)
        while i and j:
            if table[i, j] == table[i - 1, j]:
                i -= 1
            elif table[i, j] == table[i, j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                waiting.append((ours[i], theirs[j]))
    return found


class _Page(HTMLParser):
    """Gathers the texts of a page without the elements that name themselves as something else."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Pieces of each text with the named element around them, its place, and whether it lies in an article.
        self.texts: list[tuple[list[tuple[str, _Named | None]], int, bool]] = []
        # Open elements: tag, place of its block, whether it is cut, whether it lies in an article, nearest named element.
        self.stack: list[tuple[str, int, bool, bool, _Named | None]] = [("", 0, False, False, None)]
        self.open: Counter = Counter()
        # Every place with the one above it and its tag.
        self.tree: dict[int, tuple[int, str]] = {}
        self.parts: list[tuple[str, _Named | None]] = []
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        if self.parts:
            _, place, _, main, _ = self.stack[-1]
            self.texts.append((self.parts, place, main))
            self.parts = []

    def _leave(self, tag: str) -> None:
        while True:
            left = self.stack.pop()[0]
            self.open[left] -= 1
            if left == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag in ("td", "th"):
            self.parts.append((" ", None))
        block = tag in BLOCKS
        if block:
            self._flush()
            if self.open["p"]:
                self._leave("p")
            elif tag == "li" and self.stack[-1][0] == "li":
                self._leave("li")
        if tag in VOID:
            return
        _, place, cut, main, named = self.stack[-1]
        if not cut:
            said = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            cut = tag in DROPPED or tag == "header" and not main or any(k == "hidden" for k, _ in attrs)
            other = tag not in ("html", "body") and not NAMES.isdisjoint(said.lower().split())
            if other or tag == "form":
                named = _Named(named, form=not other)
            if tag in ("article", "main") and not cut:
                around = named
                while around and not (around.main if tag == "main" else around.article):
                    around.article, around.main = True, around.main or tag == "main"
                    around = around.around
            main = main or tag in ("article", "main") or "articleBody" in said
            if block and not cut:
                above, place = place, _below(place, tag, " ".join(v for k, v in attrs if v and k in ("class", "role")))
                self.tree.setdefault(place, (above, tag))
        self.stack.append((tag, place, cut, main, named))
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._flush()
        if self.open[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        _, _, cut, _, named = self.stack[-1]
        if not cut:
            self.parts.append((data, named))

    def _without(self, is_cut: Callable[[_Named], bool]) -> list[_Text]:
        joined = ((" ".join("".join(data for data, named in parts if not (named and is_cut(named))).split()), place, main)
                  for parts, place, main in self.texts)
        return [_Text(*found) for found in joined if found[0]]

    def blocks(self) -> list[_Text]:
        """The texts of the article, or all that are left where no element is marked as one.

        Named elements are cut, but not around a main element, nor around an article element if no other is left. A page
        with nothing outside its forms keeps what is in them.
        """
        left = self._without(lambda named: not named.main) or self._without(lambda named: not (named.main or named.forms))
        return [t for t in left if t.main] or [t for t in self._without(lambda named: not named.article) if t.main] or left


def _template_texts(read: DataFrame) -> DataFrame:
    """``host`` and its ``template``: place and hash of every text that most pages with the place have in common.

    Copies of an article tell nothing about the template and count once.
    """
    blocks = F.arrays_zip("places", F.transform("texts", lambda t: F.xxhash64(t)).alias("hashes"))
    # A row without a hash stands for the place itself.
    spots = F.array_union(blocks, F.transform("places", lambda p: F.struct(
        p.alias("places"), F.lit(None).cast("bigint").alias("hashes"))))
    seen = read.where("host <> ''").select("host", F.xxhash64(F.get("texts", F.col("longest"))).alias("article"), F.inline(spots))
    counts = stored(seen.distinct().groupBy("host", "places", "hashes").agg(F.count("*").alias("pages")).where(
        F.col("pages") > _TEMPLATE_SHARE * _LEAST_PAGES), "place-counts")
    places = counts.where(F.col("hashes").isNull() & (F.col("pages") >= _LEAST_PAGES)).select(
        "host", "places", F.col("pages").alias("of"))
    common = counts.where("hashes is not null").join(places, ["host", "places"]).where(F.col("pages") > _TEMPLATE_SHARE * F.col("of"))
    return common.groupBy("host").agg(F.collect_list(F.struct("places", "hashes")).alias("template"))


def _aligned(read: DataFrame) -> DataFrame:
    """``read`` with the places of every page expressed by those of its host's wrapper."""
    shapes = read.where("host <> ''").groupBy("host", "shape").agg(F.count("*").alias("pages"), F.any_value("tree").alias("tree"))
    shapes = stored(shapes, "page-trees")
    wrappers = shapes.groupBy("host").agg(F.max_by("tree", F.struct("pages", "shape")).alias("wrapper"))

    @F.pandas_udf("map<bigint,bigint>")
    def moved(trees: pd.DataFrame, wrappers: pd.DataFrame) -> pd.Series:
        out = []
        for ours, theirs in zip(trees.itertuples(index=False), wrappers.itertuples(index=False), strict=True):
            same = len(ours.places) == len(theirs.places) and (ours.places == theirs.places).all()
            pairs = {} if same else match_trees(_Tree(*map(list, ours)), _Tree(*map(list, theirs)))
            out.append({a: b for a, b in pairs.items() if a != b})
        return pd.Series(out)

    moves = stored(shapes.join(wrappers, "host").select("host", "shape", moved("tree", "wrapper").alias("moved")).where(
        F.size("moved") > 0), "aligned-trees")
    # Few trees differ from their wrapper as a rule; more of them are joined by host and tree.
    if (moves.agg(F.sum(F.size("moved"))).first()[0] or 0) <= _MAX_BROADCAST_TEXTS:
        moves = F.broadcast(moves)
    there = F.when(F.col("moved").isNull(), F.col("places")).otherwise(
        F.transform("places", lambda p: F.coalesce(F.try_element_at("moved", p), p)))
    return read.drop("tree").join(moves, ["host", "shape"], "left").withColumn("places", there).drop("moved", "shape")


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every page, empty where there is none.

    Null and broken html count as far as they can be read. Pages without a host are taken one by one. Repeated
    rows stay and get the same treatment.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\w+://([^/?#]+)", 1))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    kind = pages.schema[key].dataType.simpleString()

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [_Page(h or "") for h in batch["html"]]
            found = [page.blocks() for page in parsed]
            yield pd.DataFrame({
                "key": batch["key"], "url": batch["url"], "host": batch["host"],
                "places": [[_signed(t.place) for t in blocks] for blocks in found],
                "tree": [{"places": [*map(_signed, page.tree)], "parents": [_signed(above) for above, _ in page.tree.values()],
                          "tags": [tag for _, tag in page.tree.values()]} for page in parsed],
                "texts": [[t.text for t in blocks] for blocks in found],
                "longest": [max(range(len(b)), key=lambda i, b=b: len(b[i].text), default=0) for b in found]})

    read = stored(rows.mapInPandas(parse, f"key {kind}, url string, host string, places array<bigint>, "
                                          "tree struct<places:array<bigint>,parents:array<bigint>,tags:array<string>>, "
                                          "texts array<string>, longest int").withColumn("shape", F.xxhash64("tree")), "page-blocks")
    read = _aligned(read)
    templates = stored(_template_texts(read), "templates")
    # Templates go to every task while they are few; more of them are joined by host.
    if (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= _MAX_BROADCAST_TEXTS:
        templates = F.broadcast(templates)
    content = F.filter("texts", lambda t, i: (t == F.get("texts", F.col("longest"))) | ~F.coalesce(F.array_contains(
        "template", F.struct(F.get("places", i).alias("places"), F.xxhash64(t).alias("hashes"))), F.lit(False)))
    return read.join(templates, "host", "left").select(
        F.col("key").alias(key), "url", F.array_join(content, "\n").alias("text"))
