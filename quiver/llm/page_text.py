"""The main text of web pages, by learning what the pages of a host have in common.

Parts of a page that are never its article (menus, adverts, forms, comments and
so on) are known by their tags and class names.  All other text inside an
``article`` or ``main`` element is the main text.  On pages without one, it has
to be told from the host's template: every page becomes a tree of its blocks,
and the trees of one host are aligned by simple tree matching and merged into a
wrapper.  Text that most pages of the host share is template, the rest is content.

Wrappers are merged pair by pair, first within each task, so a host with very
many pages is learnt by many tasks side by side.  They hold hashes instead of
texts and leave out blocks that few pages have, so their size follows the host's
layout and not its number of pages.
"""

from __future__ import annotations

import hashlib
import html
import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import count, takewhile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.staging import broadcast_if_small, table
from quiver.llm.url_lists import url_host
from quiver.session import staged

#: Pages that a host must have before any of its text counts as template.
MIN_PAGES = 3
#: A wrapper leaves out blocks that fewer than one in so many of its pages have.
RARE = 20
#: Nesting beyond which the text of blocks counts to the block around them.
MAX_DEPTH = 60
#: Groups in which one host's partial wrappers are merged before the last merge.
MERGE_GROUPS = 32

BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav noscript object ol option p pre script "
    "section select style summary svg table tbody td template textarea tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title template noscript iframe svg".split())
#: Elements that a new block of the listed kinds ends, though no end tag does.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "head": {"body"}}
MAIN = frozenset(("article", "main"))
#: Blocks whose id is read like a class name outside an article; ids of headings and the like often come from their text.
SITE_PARTS = frozenset(("div", "section", "ul", "ol", "table"))
NOT_ARTICLE = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object option script select style svg template "
    "textarea title".split())
#: Class names and roles of parts that are never the article.  The whole name counts: a "share-price" is no "share".
NOT_ARTICLE_NAME = re.compile(
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disclaimer|footer|masthead|menu|"
    r"modal|nav(?:bar|igation)?|newsletter|notices?|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-]+(?:area|articles?|bar|block|box|buttons?|container|form|icons?|items?|links?|list|posts?|section|slot|unit|wrap(?:per)?))*", re.I)

TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|$|["'][^>]*(?:>|$))""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
ID = re.compile(r"""(?:^|\s)id\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
CLASS = re.compile(r"""(?:^|\s)class\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VARIES = None


class Node:
    """A block of a page or wrapper: what it is, on how many pages it was seen, its text or parts.

    A text node has ``text``, a short hash (``VARIES`` once two pages differ), and,
    on a page, ``items``: its strings with their place in the page.
    """

    __slots__ = ("sign", "pages", "text", "items", "kids")

    def __init__(self, sign: str, text: bytes | None = b"", items: list | None = None):
        self.sign, self.pages, self.text, self.items, self.kids = sign, 1, text, items or [], []


def block_sign(tag: str, rest: str) -> str:
    """What blocks are aligned by: the tag and the first class name without a digit.

    Ids, names with digits and further class names often belong to one page
    (``post-123``, ``tag-summer``), which would keep its blocks from matching.
    """
    found = CLASS.search(rest)
    names = found[1].strip("\"'").split() if found else []
    return " ".join([tag, *[name for name in names if not re.search(r"\d", name)][:1]])


def page_tree(page: str) -> tuple[Node, list[str]]:
    """The tree of a page's blocks and the texts of its ``article`` and ``main`` elements, which the tree leaves out.

    The page is read as leniently as browsers do.  Parts that are never an article are in neither.
    """
    root, main, never = Node(""), Node("main"), Node("never")
    stack, tags, opened, order, at, pending = [root], [""], Counter(), count(), 0, []

    def close_text() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            stack[-1].kids.append(Node("text", items=[(next(order), text)]))

    def close_block() -> str:
        stack.pop()
        opened[tags[-1]] -= 1
        return tags.pop()

    while True:
        found = TAG.search(page, at)
        pending.append(page[at:found.start() if found else len(page)])
        if not found:
            break
        at, (end, tag, rest) = found.end(), found.groups()
        tag = (tag or "").lower()
        if tag == "br":
            pending.append(" ")
        if tag not in BLOCKS:
            continue
        close_text()
        if end:
            while opened[tag] and close_block() != tag:
                pass
            continue
        while tag in ENDED_BY.get(tags[-1], ()):
            close_block()
        if tag in RAW:
            closing = re.compile(f"</{tag}", re.I).search(page, at)
            at = closing.start() if closing else len(page)
        ids = ID.findall(rest) if stack[-1] is not main and tag in SITE_PARTS else []
        names = " ".join(name.strip("\"'") for name in NAMES.findall(rest) + ids)
        if tag in VOID:
            continue
        node = stack[-1]
        if node is never or not _is_article(tag, names) or tag == "header" and node is not main:
            node = never
        elif node is main or tag in MAIN:
            node = main
        elif len(stack) < MAX_DEPTH:
            node = Node(block_sign(tag, rest))
            stack[-1].kids.append(node)
        stack.append(node), tags.append(tag)
        opened[tag] += 1
    close_text()
    return _runs_joined(root), [text for kid in main.kids for _, text in kid.items]


def _runs_joined(node: Node) -> Node:
    """Neighbouring blocks of the same kind, such as paragraphs, become one; texts get their hash."""
    if node.items:
        node.text = hashlib.blake2b("\n".join(text for _, text in node.items).encode("utf-8", "replace"), digest_size=8).digest()
    kids: list[Node] = []
    for kid in node.kids:
        if kids and kids[-1].sign == kid.sign:
            kids[-1].kids += kid.kids
            kids[-1].items += kid.items
        else:
            kids.append(kid)
    node.kids = [_runs_joined(kid) for kid in kids]
    return node


def tree_match(a: Node, b: Node) -> int:
    """Simple tree matching: the most nodes that both trees share in the same order and nesting."""
    if a.sign != b.sign:
        return 0
    return 1 + _aligned(a.kids, b.kids)[0]


def _aligned(a: list[Node], b: list[Node]) -> tuple[int, list[tuple[int | None, int | None]]]:
    """The best match of two rows of siblings, and the places it pairs; an unpaired place has None opposite.

    Siblings of the same kind at both beginnings and both ends belong together; only what is between them is compared.
    """
    same = lambda pairs: sum(1 for _ in takewhile(lambda pair: pair[0].sign == pair[1].sign, pairs))
    head = same(zip(a, b))
    tail = same(zip(reversed(a[head:]), reversed(b[head:])))
    if head or tail:
        score, between = _aligned(a[head:len(a) - tail], b[head:len(b) - tail])
        moved = [(None if i is None else i + head, None if j is None else j + head) for i, j in between]
        ends = [(len(a) - tail + i, len(b) - tail + i) for i in range(tail)]
        return head + score + tail, [*[(i, i) for i in range(head)], *moved, *ends]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    match = [[tree_match(x, y) for y in b] for x in a]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = max(best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + match[i][j])
    i, j, pairs = 0, 0, []
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and match[i][j] and best[i][j] == best[i + 1][j + 1] + match[i][j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif i < len(a) and best[i][j] == best[i + 1][j]:
            pairs.append((i, None))
            i += 1
        else:
            pairs.append((None, j))
            j += 1
    return best[0][0], pairs


def merged(a: Node, b: Node) -> Node:
    """The wrapper of all pages of ``a`` and ``b``."""
    both = Node(a.sign, a.text if a.text == b.text else VARIES)
    both.pages = a.pages + b.pages
    for i, j in _aligned(a.kids, b.kids)[1]:
        both.kids.append(merged(a.kids[i], b.kids[j]) if i is not None and j is not None
                         else a.kids[i] if i is not None else b.kids[j])
    return both


def without_rare(wrapper: Node, least: int) -> Node:
    """The wrapper's blocks that at least ``least`` pages have, without any page's own strings."""
    kept = Node(wrapper.sign, wrapper.text)
    kept.pages, kept.kids = wrapper.pages, [without_rare(kid, least) for kid in wrapper.kids if kid.pages >= least]
    return kept


def add_wrapper(parts: list[Node], new: Node, at_end: bool = False) -> None:
    """Add a wrapper to ``parts``, each of which has at least twice the pages of the next.

    Only wrappers of similar size are merged before the end: a block that is new
    to a large wrapper would seem rare there, even if all later pages have it.
    """
    while parts and (at_end or parts[-1].pages < 2 * new.pages):
        both = merged(parts.pop(), new)
        new = without_rare(both, both.pages // RARE)
    parts.append(new)


def whole_wrapper(parts: Iterable[Node]) -> Node:
    """One wrapper of all ``parts``, of which there is at least one."""
    rest: list[Node] = []
    for part in parts:
        add_wrapper(rest, part)
    add_wrapper(rest, rest.pop(), at_end=True)
    return rest[0]


def _is_article(tag: str, names: str) -> bool:
    return tag in MAIN or tag not in NOT_ARTICLE and not any(map(NOT_ARTICLE_NAME.fullmatch, names.split()))


def main_text(page: str, wrapper: Node) -> str:
    """The page's text blocks that belong to its article, one a line.

    Where ``article`` or ``main`` elements have text, it is all of that.
    Elsewhere it is what the host's template does not have; if all text would
    be template, as on copies of one page, none is.
    """
    tree, main = page_tree(page)
    if main:
        return "\n".join(main)
    found: list[tuple[int, str, bool]] = []

    def collect(node: Node, known: Node | None) -> None:
        fixed = (known is not None and known.text == node.text
                 and wrapper.pages >= MIN_PAGES and 2 * known.pages > wrapper.pages)
        found.extend((at, text, fixed) for at, text in node.items)
        opposite = {j: known.kids[i] for i, j in _aligned(known.kids, node.kids)[1]
                    if i is not None and j is not None} if known else {}
        for j, kid in enumerate(node.kids):
            collect(kid, opposite.get(j))

    collect(tree, wrapper)
    varying = [x for x in found if not x[2]] or found
    return "\n".join(text for _, text, _ in sorted(varying))


def to_bytes(wrapper: Node) -> bytes:
    """A tree without its pages' own strings, as plain tuples."""
    plain = lambda node: (node.sign, node.pages, node.text, [plain(kid) for kid in node.kids])
    return pickle.dumps(plain(wrapper))


def from_bytes(data: bytes) -> Node:
    def tree(sign: str, pages: int, text: bytes | None, kids: list) -> Node:
        node = Node(sign, text)
        node.pages, node.kids = pages, [tree(*kid) for kid in kids]
        return node

    return tree(*pickle.loads(data))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` from ``host, html``; :func:`from_bytes` reads a wrapper."""
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, list[Node]] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                add_wrapper(wrappers.setdefault(host, []), without_rare(page_tree(page)[0], 0))
            if len(wrappers) > 10_000:
                yield packed(wrappers)
                wrappers = {}
        if wrappers:
            yield packed(wrappers)

    def packed(wrappers: dict[str, list[Node]]) -> pd.DataFrame:
        return pd.DataFrame({"host": list(wrappers), "wrapper": [to_bytes(whole_wrapper(parts)) for parts in wrappers.values()]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        whole = whole_wrapper(map(from_bytes, rows["wrapper"]))
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [to_bytes(whole)]})

    kind = "host string, wrapper binary"
    parts = staged(pages.mapInPandas(learn, kind), "partial-wrappers")
    dealt = parts.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_GROUPS)))
    return dealt.groupBy("host", "part").applyInPandas(merge, kind).groupBy("host").applyInPandas(merge, kind)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text`` from ``page_id, url, html``.

    Text blocks are joined by a line break, white space inside a block is one
    space and character references are decoded.  A null or empty page has an
    empty text; pages without a host form a host of their own; repeated rows
    are each extracted.
    """
    rows = pages.select("page_id", "url", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
                        F.coalesce("html", F.lit("")).alias("html"))
    wrappers = staged(learn_wrappers(rows.select("host", "html")), "wrappers")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[bytes, Node] = {}
        for batch in batches:
            texts = []
            for page, packed in zip(batch["html"], batch["wrapper"]):
                packed = bytes(packed)
                if packed not in wrappers:
                    if len(wrappers) >= 1000:
                        wrappers.clear()
                    wrappers[packed] = from_bytes(packed)
                texts.append(main_text(page, wrappers[packed]))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    return rows.join(broadcast_if_small(wrappers, 20_000), "host").mapInPandas(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the dataset and its length."""
    texts = extract_text(table(spark, root, "pages", "page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
