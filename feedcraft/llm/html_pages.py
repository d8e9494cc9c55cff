"""The article on a web page, found by boosted trees over the nodes of its element tree.

Every element and every block of text gets features of its place and make-up: how much text and how many
links its subtree holds, what its tag and attributes say, how deep it lies and what stands beside it.  The
trees turn them into the probability that the node belongs to the article.  A decoder then labels the whole
page at once: an element is article, is not, or is left to its children, so nothing below a rejected element
can come back and nothing inside an accepted one is lost without a reason of its own.

The trees are fitted on pages that :func:`example_page` makes up from a seed.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedcraft.llm.storage import read_table

# A quotation mark opens a value only behind "=", and a tag that never ends takes the rest of the page.  Possessive
# repeats keep the time in line with the length, whatever the markup.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S
)
_ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_TOKEN = re.compile(r"[a-z]+")

#: Elements whose content is no text of the page.
UNREAD = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg", "iframe", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand within a line of text.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr br".split())
#: Tags and words in attributes that speak for the article, and against it.
FOR = set("article main content post entry story body text hentry prose".split())
AGAINST = set(
    "nav menu navbar navigation header masthead footer foot aside sidebar side rail ad ads advert advertisement banner sponsor "
    "sponsored promo promotion cookie cookies notice consent gdpr alert comment comments reply replies respond discussion share "
    "sharing social related recommended newsletter subscribe subscription signup login search form breadcrumb breadcrumbs widget "
    "popup modal overlay copyright legal pagination pager tags toolbar".split()
)

#: Pages to learn from, boosting rounds, and levels of a tree.
EXAMPLES, ROUNDS, DEPTH = 400, 40, 3
#: What it costs, in nats, to leave an element to its children.
SPLIT_COST = 0.7


class Page:
    """Element tree of a page in document order; node 0 is the page, text blocks are leaves."""

    def __init__(self, source: str):
        self.parent, self.tag, self.hint, self.text, self.links = [-1], ["html"], [0], [None], [0]
        self.children = [0]
        self._open, self._run, self._linked, self._in_link = [0], [], 0, 0
        self._open_tags = Counter()
        at, end = 0, len(source)
        while at < end:
            found = _TAG.search(source, at)
            self._read(source[at : found.start() if found else end])
            if not found:
                break
            at = found.end()
            if name := (found[2] or "").lower():
                if found[1]:
                    self._close(name)
                elif name in UNREAD:
                    close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
                    at = close.end() if close else end
                else:
                    self._start(name, found[3])
        self._flush()

    def _add(self, tag: str, hint: int, text: str | None, links: int) -> int:
        parent = self._open[-1]
        self.children[parent] += 1
        for values, value in zip((self.parent, self.tag, self.hint, self.text, self.links, self.children), (parent, tag, hint, text, links, 0)):
            values.append(value)
        return len(self.parent) - 1

    def _read(self, text: str) -> None:
        if text:
            self._run.append(text)
            self._linked += len(text) * bool(self._in_link)

    def _flush(self) -> None:
        if self._run:
            text = " ".join(html.unescape("".join(self._run)).split())
            if text:
                self._add("#" + self.tag[self._open[-1]], 0, text, min(self._linked, len(text)))
            self._run, self._linked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name in INLINE:
            self._in_link += name == "a"
            if name == "br":
                self._run.append(" ")
            return
        self._flush()
        if name in ("html", "body", "head") or name in VOID:
            return
        while self.tag[self._open[-1]] in ("p", name if name in ("li", "dt", "dd", "tr", "td", "th", "option") else "p"):
            self._pop()  # these end where the next begins
        words = {name, *(w for a in _ATTRIBUTE.findall(attributes) for w in _TOKEN.findall(a.lower()))} if attributes else {name}
        self._open.append(self._add(name, len(words & FOR) - 2 * len(words & AGAINST), None, 0))
        self._open_tags[name] += 1

    def _pop(self) -> str:
        name = self.tag[self._open.pop()]
        self._open_tags[name] -= 1
        return name

    def _close(self, name: str) -> None:
        if name in INLINE:
            self._in_link = max(0, self._in_link - (name == "a"))
            return
        self._flush()
        self._in_link = 0
        if self._open_tags[name]:
            while self._pop() != name:
                pass

    def features(self) -> np.ndarray:
        """One row per node."""
        n = len(self.parent)
        parent, own_hint = self.parent, self.hint
        chars = [len(t) if t else 0 for t in self.text]
        stops = [t.count(".") + t.count(",") if t else 0 for t in self.text]
        links, blocks, nodes = list(self.links), [int(t is not None) for t in self.text], [1] * n
        paragraphs = [int(t in ("#p", "#h1")) for t in self.tag]
        for i in range(n - 1, 0, -1):
            up = parent[i]
            for sums in (chars, stops, links, blocks, nodes, paragraphs):
                sums[up] += sums[i]
        depth, worst, best, place, seen = [0] * n, [0] * n, [0] * n, [0] * n, [0] * n
        for i in range(1, n):
            up = parent[i]
            depth[i], place[i] = depth[up] + 1, seen[up]
            seen[up] += 1
            worst[i], best[i] = min(worst[up], own_hint[i]), max(best[up], own_hint[i])
        beside = [self.children[p] if p >= 0 else 1 for p in parent]
        x = np.array([chars, stops, links, blocks, nodes, paragraphs, depth, own_hint, worst, best, place, beside], np.float32).T
        size, up = np.maximum(x[:, 0], 1), np.maximum(parent, 0)
        listed = np.array([t in ("li", "#li", "ul", "ol", "#a", "#td") for t in self.tag], np.float32)
        return np.column_stack([
            np.log1p(x[:, 0]), x[:, 1] / size, x[:, 2] / size, size / np.maximum(x[:, 3], 1), size / x[:, 4], x[:, 5] / np.maximum(x[:, 3], 1),
            x[:, 6], x[:, 7], x[:, 8], x[:, 9], x[:, 10] / np.maximum(x[:, 11], 1), x[:, 11], size / size[up], size / size[0], listed,
        ])

    def article(self, chance: np.ndarray) -> str:
        """Text of the nodes that the likeliest consistent labelling puts in the article, joined by blanks."""
        n = len(self.parent)
        inside, outside = -np.log(chance), -np.log1p(-chance)
        inside, outside = inside.tolist(), outside.tolist()
        split = [SPLIT_COST] * n
        for i in range(n - 1, 0, -1):
            up = self.parent[i]
            cheapest = min(inside[i], outside[i], split[i] if self.text[i] is None else np.inf)
            inside[up] += inside[i]
            outside[up] += outside[i]
            split[up] += cheapest
        label, kept = [None] * n, []
        for i in range(n):
            label[i] = label[self.parent[i]] if i else None
            if label[i] is None and i:
                whole = min(inside[i], outside[i])
                if self.text[i] is not None or whole <= split[i]:
                    label[i] = inside[i] < outside[i]
            if label[i] and self.text[i]:
                kept.append(self.text[i])
        return " ".join(kept)


class BoostedTrees:
    """Gradient-boosted trees for a yes-or-no question; each level of a tree asks one thing of all its nodes."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS, depth: int = DEPTH, rate: float = 0.3):
        cuts = [np.unique(np.quantile(column, np.linspace(0.02, 0.98, 32))) for column in x.T]
        binned = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)]
        self.start = np.log(y.mean() / (1 - y.mean()))
        score, self.trees = np.full(len(y), self.start), []
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-score))
            slope, weight = y - chance, chance * (1 - chance)
            leaf, tests = np.zeros(len(y), np.int64), []
            for level in range(depth):
                best = (-1.0, 0, 0)
                for f, (bins, c) in enumerate(zip(binned, cuts)):
                    width, cells = len(c) + 1, leaf * (len(c) + 1) + bins
                    g, h = (np.bincount(cells, w, width << level).reshape(-1, width).cumsum(axis=1) for w in (slope, weight))
                    gain = (g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)).sum(axis=0)[:-1]
                    if len(gain) and gain.max() > best[0]:
                        best = (gain.max(), f, int(gain.argmax()))
                tests.append((best[1], cuts[best[1]][best[2]]))
                leaf = 2 * leaf + (binned[best[1]] > best[2])
            g, h = np.bincount(leaf, slope, 1 << depth), np.bincount(leaf, weight, 1 << depth)
            values = rate * g / (h + 1)
            self.trees.append((tests, values))
            score += values[leaf]

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Probability of yes for each row."""
        score = np.full(len(x), self.start)
        for tests, values in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for feature, cut in tests:
                leaf = 2 * leaf + (x[:, feature] > cut)
            score += values[leaf]
        return np.clip(1 / (1 + np.exp(-score)), 1e-6, 1 - 1e-6)


def example_page(seed: int) -> str:
    """A made-up page: words of its article begin with ``m``, all others with ``b``."""
    rng = random.Random(seed)
    pick, often = rng.choice, lambda share: rng.random() < share

    def words(first: str, low: int, high: int) -> str:
        said = [first + "abcdefgh"[: rng.randint(0, 8)] + pick(["", "", "", "", "", ",", "."]) for _ in range(rng.randint(low, high))]
        return " ".join(said) + "."

    def wrap(tag: str, inner: str, names: list[str] = ()) -> str:
        return f"<{tag}" + (f' {pick(["class", "id"])}="{pick(names)}"' if names else "") + f">{inner}</{tag}>"

    links = lambda: wrap("ul", "".join(f'<li><a href="/x">{words("b", 1, 3)}</a></li>' for _ in range(rng.randint(2, 12))))
    aside = {
        "menu": lambda: wrap(pick(["nav", "div"]), links(), ["menu", "nav main-nav", "navbar"]) if often(0.6) else wrap("nav", links()),
        "header": lambda: wrap("header", words("b", 1, 8) + links() * often(0.5)),
        "footer": lambda: wrap("footer", words("b", 2, 25)) if often(0.6) else wrap("div", words("b", 2, 25), ["footer", "copyright"]),
        "side": lambda: wrap(pick(["aside", "div"]), wrap("h3", words("b", 1, 3)) + pick([links, lambda: wrap("p", words("b", 4, 40))])(), ["sidebar", "widget", "related", "side-rail"]),
        "ad": lambda: wrap("div", pick([words("b", 2, 15), wrap("p", words("b", 3, 20))]), ["ad", "ads banner", "advert", "promo", "sponsored"]),
        "notice": lambda: wrap("div", wrap("p", words("b", 4, 30)), ["cookie-notice", "consent", "alert notice", "newsletter"]),
        "form": lambda: wrap("form", f"<label>{words('b', 1, 4)}</label><input>" + wrap("p", words("b", 1, 8))),
        "comments": lambda: wrap(pick(["section", "div"]), "".join(wrap("div", wrap("p", words("b", 3, 60)), ["comment", "reply"]) for _ in range(rng.randint(1, 6))), ["comments", "discussion", "respond"]),
    }
    some = lambda kinds, share: "".join(aside[kind]() for kind in kinds if often(share))
    paragraphs = [wrap("p", words("m", 1, pick([3, 20, 150]))) for _ in range(rng.randint(1, 12))]
    for tag, share in (("h2", 0.3), ("blockquote", 0.15)):
        if often(share):
            paragraphs.insert(rng.randint(0, len(paragraphs)), wrap(tag, words("m", 1, 12)))
    if often(0.2):
        paragraphs.insert(rng.randint(0, len(paragraphs)), wrap("ul", "".join(wrap("li", words("m", 2, 20)) for _ in range(3))))
    if often(0.3):
        paragraphs.insert(rng.randint(0, len(paragraphs)), some(["ad", "notice", "form"], 0.4))
    story = wrap("h1", words("m", 1, 12)) * often(0.85) + "".join(paragraphs) + some(["comments", "side"], 0.15)
    story = pick([lambda: wrap("article", story), lambda: wrap("main", story), lambda: wrap("div", story, ["content", "post-body", "entry", "story"]), lambda: wrap("div", story)])()
    page = some(["notice", "header", "menu", "ad"], 0.5) + some(["side"], 0.3) + story + some(["comments", "side", "ad", "form", "footer"], 0.5)
    return f"<html><body>{wrap('div', page) if often(0.3) else page}</body></html>"


@lru_cache(maxsize=1)
def fitted_trees(examples: int = EXAMPLES) -> BoostedTrees:
    """Trees fitted on ``examples`` made-up pages; a node is article if most of its text is."""
    features, answers = [], []
    for seed in range(examples):
        page = Page(example_page(seed))
        good, size = ([0] * len(page.parent) for _ in range(2))
        for i in range(len(page.parent) - 1, -1, -1):
            if page.text[i]:
                size[i], good[i] = len(page.text[i]), len(page.text[i]) * (page.text[i][0] == "m")
            if i:
                good[page.parent[i]] += good[i]
                size[page.parent[i]] += size[i]
        features.append(page.features())
        answers += [2 * g > s for g, s in zip(good, size)]
    return BoostedTrees(np.concatenate(features), np.array(answers, float))


def main_texts(sources: list[str | None], trees: BoostedTrees) -> list[str]:
    """The article of each page; a null or empty page has none."""
    pages = [Page(source or "") for source in sources]
    if not pages:
        return []
    chance = trees.chance(np.concatenate([page.features() for page in pages]))
    ends = np.cumsum([len(page.parent) for page in pages])
    return [page.article(chance[end - len(page.parent) : end]) for page, end in zip(pages, ends)]


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``.

    Character references are decoded, white space within a block becomes one blank, and blocks follow each
    other in page order with one blank between.  A column ``text`` of the input is replaced; null or empty
    pages have an empty text, and an empty table gives no rows.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    plain = [f"kept{i}" for i in range(len(kept))]  # the real names may hold dots
    trees = pages.sparkSession.sparkContext.broadcast(fitted_trees())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = pa.array(main_texts(part.column("html").to_pylist(), trees.value), pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in plain), texts], [*plain, "text"])

    named = pages.select(*["`" + c.replace("`", "``") + "`" for c in kept], "html").toDF(*plain, "html")
    return named.mapInArrow(work, named.drop("html").schema.add("text", "string")).toDF(*kept, "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    return extract_text(read_table(spark, folder, "pages")).selectExpr("page_id", "url", "text", "length(text)::bigint AS n_chars")
