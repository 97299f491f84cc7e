"""Article text of web pages, found by inducing a wrapper for each host.

Pages of a host come from few templates. Each page's DOM is reduced to a
skeleton in which siblings of one kind are one node, and the skeletons of a host
are aligned by simple tree matching into one wrapper tree. A wrapper node with
the same text on all pages is template; nodes whose text varies are slots.
Copies of one page count once, and inline elements belong to their block. The
article is the text in the slots, without the parts whose element or class says
that they are menus, adverts, notices, forms or comments.

Wrappers are merged within each task first, then across tasks in two steps, so
a host with most of the pages needs no more memory than any other.
"""

from __future__ import annotations

import html as markup
import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.url_rules import host_of
from quarry.session import ship_package
from quarry.sources.tables import read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|textarea|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<title\b[^>]*>(?:[^<]|<(?!/?[a-z]))*+
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[!?/][^>]*>
    |([^<]+|<)""",
    re.S | re.I | re.X,
)
# The same for what follows a tag whose quotes never end: there a tag ends at the next bracket.
LOOSE_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|textarea|iframe)\b[^<>]*>.*?(?:</\1\s*>|\Z)
    |<title\b[^<>]*>(?:[^<]|<(?!/?[a-z]))*+
    |<(/?)([a-z][^\s/<>]*+)([^<>]*+)>
    |<[!?/][^<>]*>
    |([^<]+|<)""",
    re.S | re.I | re.X,
)
OPEN_TAG = re.compile(r"<[a-z/!?]", re.I)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MARK_SIGN = {"class": "", "id": "#", "role": "role="}

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
# Elements within the flow of a text whose contents are no part of it.
SKIPPED = frozenset("button noscript select svg template".split())
# A control holds no other of its kind, so one that starts again before its end tag was never closed.
CONTROL_TAG = {tag: re.compile(rf"<(/?){tag}\b", re.I) for tag in ("button", "select")}
# Elements that cannot be in a drawing and so end one that was left open.
NOT_DRAWN = frozenset("blockquote dl h1 h2 h3 h4 h5 h6 hr li ol p pre table ul div".split())
# Elements that end when another of the listed ones starts beside them.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"},
}

# Elements that a page may have in its head.
HEAD_TAGS = frozenset("head base link meta noscript template".split())

ARTICLE = re.compile(r"^(?:article|main)\b|\b(?:article|main-content|post-content|entry-content|articlebody)\b")
MAIN = re.compile(r"^main\b| role=main\b")
OTHER_TAGS = frozenset("head nav footer aside form menu dialog".split())


def part_names(words: str) -> re.Pattern:
    """Matches whole class names that call an element one of ``words``.

    ``site-footer`` and ``comments-list`` name a part of the page; ``with-sidebar``, ``has-comments`` or
    ``nav-closed`` only say how the page looks.
    """
    boxes = (
        "0|area|bar|block|body|box|buttons?|card|container|content|form|group|icons?|inner|items?|left|links?|list|"
        "main|message|meta|module|overlay|panel|posts?|right|row|section|signup|slot|text|thread|title|top|unit|"
        "widgets?|wrap|wrapper"
    )
    return re.compile(
        rf"#?(?!(?:.*[_-])?(?:with|without|no|not|has|hide|show)[_-])(?:[^_-]*[_-]+)*?(?:{words})(?:[_-]+(?:{boxes}))*[_-]*"
    )


# Parts that surround an article, and parts that are no article wherever they are.
FRAME_NAME = part_names("sidebar|menu|nav\\w*|breadcrumbs?|footer|search|login")
HEADER_NAME = part_names("header|masthead|banner")
EXTRA_NAME = part_names(
    "ads?|advert\\w*|sponsor\\w*|promo\\w*|cookies?|consent|notices?|disclaimer|comments?|replies|respond|share|sharing|"
    "social|related|popup|modal|newsletter|subscribe|(?:ad|cookie|consent|promo)[_-]banner"
)

# A text is template once this many pages of a host with different main texts carry it and none another in its place.
TEMPLATE_PAGES = 5
KEPT_HOSTS = 2_000


def is_inline(label: str) -> bool:
    return label.split(" ", 1)[0] in INLINE


def add_pages(seen: list[int], more: list[int]) -> None:
    """Add checksums to ``seen`` until there are enough to tell a template."""
    for page in more:
        if len(seen) < TEMPLATE_PAGES and page not in seen:
            seen.append(page)


def tokens(source: str) -> Iterator[re.Match]:
    """Tags, comments and texts in order, in time linear in the length of the page."""
    for token in TOKEN.finditer(source):
        if token[5] == "<" and OPEN_TAG.match(source, token.start()):
            yield from LOOSE_TOKEN.finditer(source, token.start())
            return
        yield token


class Page:
    """Skeleton of one page: each node's label and parent, and the texts in page order."""

    def __init__(self, source: str | None):
        self.labels, self.parents = ["html"], [-1]
        self.texts: list[tuple[int, int, str]] = []
        known: dict[tuple[int, str], int] = {}
        stack = [("html", 0)]
        block = 0
        for token in tokens(source or ""):
            text = token[5]
            if text is not None:
                if stack[-1][1] is not None:
                    self.texts.append((stack[-1][1], block, text))
                continue
            tag = token[3]
            if tag is None:
                continue
            tag = tag.lower()
            if token[2]:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if tag not in INLINE and tag not in SKIPPED and stack[at][1] is not None:
                    block += 1
                if at:
                    del stack[at:]
                continue
            if stack[-1][1] is None and tag in NOT_DRAWN:
                open_tags = [t for t, _ in stack]
                if "svg" in open_tags and "foreignobject" not in open_tags:
                    del stack[open_tags.index("svg"):]
            if stack[-1][1] is None or tag in SKIPPED:
                again = CONTROL_TAG[tag].search(source, token.end()) if tag in CONTROL_TAG else None
                closed = tag not in CONTROL_TAG or (again and again[1])
                if closed and tag not in VOID and not token[4].endswith("/"):
                    stack.append((tag, None))
                continue
            if stack[-1][0] == "head" and tag not in HEAD_TAGS:
                stack.pop()
            if tag not in INLINE:
                block += 1
            if tag in ("html", "body"):
                continue
            if tag not in INLINE:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == "p" or tag in ENDED_BY.get(stack[i][0], ()):
                        del stack[i:]
                        break
                    if stack[i][0] not in INLINE:
                        break
            if tag == "br":
                self.texts.append((stack[-1][1], block, " "))
            if tag in VOID:
                continue
            marks = [MARK_SIGN[kind.lower()] + name for kind, *names in MARKS.findall(token[4]) for name in "".join(names).split()]
            label = " ".join([tag, *(re.sub(r"[0-9]+", "0", mark.lower()) for mark in marks)])
            parent = stack[-1][1]
            node = known.get((parent, label))
            if node is None:
                node = known[parent, label] = len(self.labels)
                self.labels.append(label)
                self.parents.append(parent)
            if not token[4].endswith("/"):
                stack.append((tag, node))

    def shape(self) -> str:
        return "\n".join(f"{p} {label}" for p, label in zip(self.parents, self.labels))

    def tree(self) -> tuple[list, list[list]]:
        """Wrapper tree of this page alone, and its nodes in order: ``[label, pages, low, high, children]``.

        ``pages`` has the checksums of up to ``TEMPLATE_PAGES`` different main texts around the node.
        """
        nodes = [[label, [], 0, 0, []] for label in self.labels]
        for node, parent in zip(nodes[1:], self.parents[1:]):
            nodes[parent][4].append(node)
        return nodes[0], nodes

    def digests(self) -> dict[int, int]:
        """Checksum of the text in each block, with that of its inline elements."""
        blocks: list[int] = []
        for node, (label, parent) in enumerate(zip(self.labels, self.parents)):
            blocks.append(blocks[parent] if is_inline(label) else node)
        sums: dict[int, int] = {}
        for node, _, text in self.texts:
            node = blocks[node]
            if not text.isspace():
                sums[node] = zlib.crc32(text.strip().encode("utf-8", "replace"), sums.get(node, 0))
        return sums


def matching(a: list, b: list) -> list[tuple[list, list]]:
    """Simple tree matching: the most node pairs that keep labels, ancestry and order."""
    pairs = [(a, b)] if a[0] == b[0] else []
    for x, y in pairs:
        pairs += [(c, d) for c in x[4] for d in y[4] if c[0] == d[0]]
    # For each pair, the size of its best match and the pairs of children in it, as a linked list.
    best: dict[tuple[int, int], tuple[int, tuple | None]] = {}
    for x, y in reversed(pairs):
        above = [(0, None)] * (len(y[4]) + 1)
        for c in x[4]:
            row = [(0, None)]
            for j, d in enumerate(y[4]):
                top = row[j] if row[j][0] > above[j + 1][0] else above[j + 1]
                if c[0] == d[0]:
                    size = above[j][0] + best[id(c), id(d)][0]
                    if size > top[0]:
                        top = (size, (above[j][1], c, d))
                row.append(top)
            above = row
        best[id(x), id(y)] = above[-1][0] + 1, above[-1][1]
    chosen = pairs[:1]
    for x, y in chosen:
        link = best[id(x), id(y)][1]
        while link:
            link, c, d = link
            chosen.append((c, d))
    return chosen


def merge(wrapper: list, other: list) -> dict[int, list]:
    """Merge the tree ``other`` into ``wrapper``; returns the wrapper's node for each of its nodes, by ``id``."""
    place = {id(y): x for x, y in matching(wrapper, other)}
    nodes = [other]
    for node in nodes:
        into = place[id(node)]
        if node[1]:
            into[2], into[3] = (min(into[2], node[2]), max(into[3], node[3])) if into[1] else (node[2], node[3])
            add_pages(into[1], node[1])
        at = 0
        for child in node[4]:
            if id(child) in place:
                at = next(i for i, x in enumerate(into[4]) if x is place[id(child)]) + 1
            else:
                place[id(child)] = [child[0], [], 0, 0, []]
                into[4].insert(at, place[id(child)])
                at += 1
        nodes += node[4]
    return place


def packed(wrapper: list) -> str:
    """A tree as JSON of its nodes in a row, each with its parent's place, so that depth does not matter."""
    nodes, rows = [(-1, wrapper)], []
    for at, (parent, node) in enumerate(nodes):
        rows.append([parent, *node[:4]])
        nodes += [(at, child) for child in node[4]]
    return json.dumps(rows)


def unpacked(text: str) -> list:
    nodes: list[list] = []
    for parent, *node in json.loads(text):
        nodes.append([*node, []])
        if parent >= 0:
            nodes[parent][4].append(nodes[-1])
    return nodes[0]


def _page_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper per host for the pages of a task; handed on early when a task has very many hosts."""
    wrappers: dict[str, list] = {}
    places: dict[tuple[str, str], tuple[list[list], list[str]]] = {}

    def rows() -> pd.DataFrame:
        return pd.DataFrame({"host": list(wrappers), "wrapper": [packed(w) for w in wrappers.values()]}, dtype=object)

    for batch in batches:
        for host, source in zip(batch["host"], batch["html"]):
            page = Page(source)
            key = (host, page.shape())
            if key not in places:
                tree, nodes = page.tree()
                place = merge(wrappers.setdefault(host, ["html", [], 0, 0, []]), tree)
                alone = _slots(tree)
                places[key] = [place[id(n)] for n in nodes], [alone[id(n)] for n in nodes]
            found, kinds = places[key]
            main = [zlib.crc32(article(page, kinds).encode("utf-8", "replace"))]
            for at, digest in page.digests().items():
                node = found[at]
                node[2], node[3] = (min(node[2], digest), max(node[3], digest)) if node[1] else (digest, digest)
                add_pages(node[1], main)
        if len(wrappers) > KEPT_HOSTS:
            yield rows()
            wrappers, places = {}, {}
    yield rows()


def _merged(group: pd.DataFrame) -> pd.DataFrame:
    """The wrappers of one host as one."""
    first, *others = sorted(group["wrapper"])
    wrapper = unpacked(first)
    for other in others:
        merge(wrapper, unpacked(other))
    return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [packed(wrapper)]})


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper)`` from all ``(host, html)``, one row per host."""
    kind = "host string, wrapper string"
    parts = pages.select("host", "html").mapInPandas(_page_wrappers, kind).withColumn("part", F.spark_partition_id() % 64)
    some = parts.groupBy("host", "part").applyInPandas(lambda g: _merged(g), kind)
    return some.groupBy("host").applyInPandas(lambda g: _merged(g), kind)


def part_of(label: str, around: str) -> str:
    """What the text of an element is, from its label and what it is in.

    That is ``article``, ``text`` outside any article, ``other``, or ``frame`` for a part that is named like a
    sidebar or a menu but may hold the article all the same; an article in such a part is ``framed``.
    """
    tag, *names = label.split(" ")
    within = around in ("article", "framed")
    if around == "other" or tag in OTHER_TAGS or (tag == "header" and not within):
        return "other"
    if re.fullmatch("h[1-6]", tag):
        names = [name for name in names if name[0] != "#"]
    if any(EXTRA_NAME.fullmatch(name) for name in names):
        return "other"
    if MAIN.search(label):
        return "article"
    if any(FRAME_NAME.fullmatch(name) or (HEADER_NAME.fullmatch(name) and not within) for name in names):
        return "other" if within else "frame"
    if ARTICLE.search(label) and not within:
        return "framed" if around == "frame" else "article"
    return around


def _slots(wrapper: list) -> dict[int, str]:
    """What each wrapper node's text is, by ``id``: ``article``, ``framed``, ``text`` outside any article, or ``other``."""
    kinds: dict[int, str] = {}
    varies = False
    stack = [(wrapper, "text")]
    while stack:
        node, kind = stack.pop()
        kind = part_of(node[0], kind)
        kinds[id(node)] = "other" if kind == "frame" else kind
        varies |= kinds[id(node)] != "other" and node[2] != node[3]
        stack += [(child, kind) for child in node[4]]
    stack = [(wrapper, False)]
    while stack and varies:
        node, template = stack.pop()
        if not is_inline(node[0]):
            template = len(node[1]) >= TEMPLATE_PAGES and node[2] == node[3] and not re.match(r"h[1-6]\b", node[0])
        if template:
            kinds[id(node)] = "other"
        stack += [(child, template) for child in node[4]]
    return kinds


def article(page: Page, kinds: list[str]) -> str:
    """The page's article, one line per block, from the kind of each of its nodes.

    Without an article, it is the text outside the other parts, or an article in a frame if that is longer.
    """
    found = dict.fromkeys(("article", "framed", "text", "other"), 0)
    for node, _, text in page.texts:
        found[kinds[node]] += len(text.strip())
    wanted = "article" if found["article"] else "framed" if found["framed"] > found["text"] else "text"
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if kinds[node] == wanted:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(markup.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``; empty if there is none.

    ``pages`` has ``url`` and ``html``; both may be null. Pages without a host
    share one wrapper. Other columns are kept, except a former ``text``, and so are
    all rows, repeated ones included.
    """
    ship_package(pages.sparkSession)
    hosted = pages.withColumn("_host", host_of(F.col("url")))
    wrappers = stored(induce_wrappers(hosted.select(F.col("_host").alias("host"), "html")), "wrappers")

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        trees: dict[str, tuple[list, dict[int, str]]] = {}
        kinds: dict[tuple[str, str], list[str]] = {}
        for sources, wrapper_texts in batches:
            texts = []
            for source, wrapper in zip(sources, wrapper_texts):
                page = Page(source)
                key = (wrapper, page.shape())
                if key not in kinds:
                    if len(kinds) > KEPT_HOSTS:
                        trees.clear()
                        kinds.clear()
                    if wrapper not in trees:
                        tree = unpacked(wrapper)
                        trees[wrapper] = tree, _slots(tree)
                    tree, slots = trees[wrapper]
                    own, nodes = page.tree()
                    place = {id(y): x for x, y in matching(tree, own)}
                    alone = _slots(own)
                    kinds[key] = [slots[id(place[id(n)])] if id(n) in place else alone[id(n)] for n in nodes]
                texts.append(article(page, kinds[key]))
            yield pd.Series(texts, dtype=object)

    wrappers = wrappers.toDF("_wrapper_host", "_wrapper")
    joined = hosted.join(wrappers, F.col("_host") == F.col("_wrapper_host"))
    kept = [c for c in pages.columns if c != "text"]
    return joined.select(*kept, text_of("html", "_wrapper").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    texts = extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
