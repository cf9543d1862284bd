"""Extract the article of web pages by wrapper induction.

A page becomes a tree of its block elements, and each run of text in it has a
key: its text and the labels of the elements around it. Over all pages of a
host it is counted on how many each key stands, for the host as a whole, for
pages of one layout and for pages of one section (the first part of the url's
path). Keys that most pages of such a group share are constant, all other texts
are slots. For each layout and section of a host, the page that holds the most
constant texts becomes the reference, and every page is aligned with it by
simple tree matching. Constant texts that meet in the alignment are template
and are dropped; slots are content. Menus, footers, sidebars, notices, adverts
and comments that are recognised by element, class, id or role are left out too.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.text import map_rows, stored

#: A text belongs to a template if it stands on this many pages and on this share of a group.
MIN_PAGES, MIN_SHARE = 3, 0.75
#: If a template takes over this share of a page's article, the pages are copies of each other.
COPY_SHARE = 0.75
#: Elements that make up a page's layout, down to this depth.
LAYOUT_ELEMENTS = frozenset("div section article main aside nav header footer form table".split())
LAYOUT_DEPTH = 4
#: Stands for each nav and footer element among the numbers of page furniture.
MENU = 0
#: A run of text and the end of an element in a page's shape; other numbers are element labels.
TEXT, END = 1, 0
#: Subtrees that one task remembers.
MAX_SUBTREES = 200_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|</(?P<close>[a-zA-Z][^\s/>]*)[^>]*>"
    r"""|<(?P<open>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[a-zA-Z!?][^>]*>", re.S | re.I)
ROLE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr img picture".split())
VOID = frozenset("area base br col embed hr input link meta param source track".split())
#: A new element of the first kind ends an open one of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

CHROME_ELEMENTS = frozenset("nav footer aside form button select menu dialog object canvas audio video".split())
CHROME_WORDS = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer header masthead cookie cookies consent notice alert popup modal newsletter subscribe "
    "share sharing social related recommended comment comments disqus reply replies login search widget "
    "complementary contentinfo".split())
#: Words that may stand beside those above in a class name or id: related-posts is furniture, related-work is not.
PLACE_WORDS = frozenset(
    "area bar block bottom box button buttons container count form global inner items left link links list main module "
    "page panel posts right section signup site slot stories thread top unit wrap wrapper".split())
#: Inside an article these name its title block.
TITLE_WORDS = frozenset(("header", "masthead"))


class Element:
    """A block element or, with ``text``, a run of text in one."""

    __slots__ = ("children", "label", "named", "tag", "text", "words")

    def __init__(self, tag: str, names: list[str] | None = None, text: str | None = None) -> None:
        parts = [frozenset(re.split("[_-]+", name)) - {""} for name in names or ()]
        words = frozenset().union(*parts)
        self.tag, self.words, self.text, self.children = tag, words, text, []
        #: The furniture words of names that hold no word about content.
        self.named = frozenset().union(*(p & CHROME_WORDS for p in parts if p <= CHROME_WORDS | PLACE_WORDS))
        stable = () if tag in ("html", "body") else sorted(w for w in words if not re.search(r"\d", w))
        self.label = ".".join([tag, *stable])

    def is_furniture(self, inside: bool) -> bool:
        """Whether tag or names tell that this is no article text; ``inside`` an article, headers hold its title."""
        if self.tag in ("html", "body") or self.tag in HEADINGS:
            return False
        return (self.tag in CHROME_ELEMENTS or self.tag == "header" and not inside
                or bool(self.named - TITLE_WORDS if inside else self.named))


def parse(page: str) -> Element:
    """The tree of a page's block elements with their text; missing end tags are supplied."""
    root = Element("html")
    stack, pending, at = [root], [], 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            stack[-1].children.append(Element("#text", text=text))

    for token in TOKEN.finditer(page):
        if token.start() > at:
            pending.append(page[at:token.start()])
        at = token.end()
        opened, closed = token["open"], token["close"]
        if opened:
            tag = opened.lower()
            if tag in VOID:
                if tag == "br":
                    pending.append(" ")
                elif tag == "hr":
                    flush()
            elif tag not in INLINE:
                flush()
                if stack[-1].tag == "p" or stack[-1].tag in HEADINGS and tag in HEADINGS:
                    stack.pop()
                while len(stack) > 1 and stack[-1].tag in CLOSES.get(tag, ()):
                    stack.pop()
                element = Element(tag, [name for m in ROLE.finditer(token["attributes"])
                                        for name in (m[2] or m[3] or m[4] or "").lower().split()])
                stack[-1].children.append(element)
                if not token["attributes"].endswith("/"):
                    stack.append(element)
        elif closed:
            tag = closed.lower()
            if tag not in INLINE and tag not in VOID:
                flush()
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if depth:
                    del stack[depth:]
    pending.append(page[at:])
    flush()
    return root


def _key(above: bytes, label: str) -> bytes:
    return blake2b(above + label.encode("utf-8", "surrogatepass"), digest_size=8).digest()


def _number(key: bytes) -> int:
    return int.from_bytes(key, "little", signed=True)


def blocks(page: str | None) -> tuple[int, list[int], list[int], list[str], list[bool], list[list[int]]]:
    """A page's layout, its shape and, for each run of text in page order, its key, text, whether an article holds
    it, and the numbers of the elements around it that look like page furniture."""
    shape, keys, found, marked, listed, layout = [], [], [], [], [], set()
    waiting, furniture = [(parse(page or ""), b"", 0, False, [])], 0
    while waiting:
        element, above, depth, inside, around = waiting.pop()
        if element is None:
            shape.append(END)
            continue
        if element.text is not None:
            shape.append(TEXT)
            keys.append(_number(_key(above, element.text)))
            found.append(element.text)
            marked.append(inside)
            listed.append(around)
            continue
        shape.append(2 + crc32(element.label.encode("utf-8", "surrogatepass")) % (2**31 - 2))
        path = _key(above, element.label)
        if depth <= LAYOUT_DEPTH and element.tag in LAYOUT_ELEMENTS:
            layout.add(path)
        main = element.tag in ("article", "main") or element.tag in ("div", "section", "td") and "main" in element.words
        if element.is_furniture(inside):
            furniture += 1
            around = [*around, MENU if element.tag in ("nav", "footer") else furniture]
        waiting.append((None, path, depth, inside, around))
        waiting += [(c, path, depth + 1, inside or main, around) for c in reversed(element.children)]
    return _number(_key(b"", "".join(sorted(p.hex() for p in layout)))), shape, keys, found, marked, listed


class TreeMatcher:
    """Simple tree matching of pages, where equal subtrees are one node and are matched once.

    Two nodes match if their labels are equal; their children are aligned in
    order so that the number of matched nodes is largest.
    """

    def __init__(self) -> None:
        self.numbers, self.nodes, self.known = {}, [], {}

    def tree(self, shape: list[int], keys: list[int], constant: set[int]) -> int:
        """The root node of a page; texts whose key is not ``constant`` are slots and all alike."""
        texts, opened = iter(keys), [(0, [])]
        for sign in shape:
            if sign == TEXT:
                key = next(texts)
                opened[-1][1].append(self._node((TEXT, key if key in constant else None), ()))
            elif sign == END:
                label, children = opened.pop()
                opened[-1][1].append(self._node((label, None), tuple(children)))
            else:
                opened.append((sign, []))
        return opened[0][1][0]

    def _node(self, label: tuple, children: tuple[int, ...]) -> int:
        number = self.numbers.setdefault((label, children), len(self.nodes))
        if number == len(self.nodes):
            size, texts, constant = 1, int(label[0] == TEXT), [0] if label[1] is not None else []
            for child in children:
                _, _, more, count, places = self.nodes[child]
                constant += [texts + place for place in places]
                size, texts = size + more, texts + count
            self.nodes.append((label, children, size, texts, constant))
        return number

    def match(self, page: int, reference: int) -> list[int]:
        """Places, among the page's runs of text, of the constant texts that meet their like in the reference."""
        waiting = [(page, reference)]
        while waiting:
            a, b = waiting[-1]
            if self._matched(a, b) is None:
                missing = self._align(a, b)
                if missing:
                    waiting += missing
                    continue
            waiting.pop()
        return self._matched(page, reference)[1]

    def _matched(self, a: int, b: int) -> tuple[int, list[int]] | None:
        """Matched nodes and constant texts of two subtrees; None if they have not been aligned yet."""
        if a == b:
            return self.nodes[a][2], self.nodes[a][4]
        if self.nodes[a][0] != self.nodes[b][0]:
            return 0, []
        return self.known.get((a, b))

    def _align(self, a: int, b: int) -> list[tuple[int, int]]:
        """Align the children of two nodes, or return the pairs of children to align before."""
        left, right = self.nodes[a][1], self.nodes[b][1]
        # Equal subtrees at either end belong together in a best alignment
        least = min(len(left), len(right))
        head = next((i for i in range(least) if left[i] != right[i]), least)
        tail = next((i for i in range(least - head) if left[-1 - i] != right[-1 - i]), least - head)
        rows, columns = left[head:len(left) - tail], right[head:len(right) - tail]
        pairs = {(x, y): self._matched(x, y) for x in set(rows) for y in set(columns)}
        if missing := [pair for pair, done in pairs.items() if done is None]:
            return missing
        best = [[0] * (len(columns) + 1)]
        for x in rows:
            above, row = best[-1], [0]
            for j, y in enumerate(columns):
                row.append(max(above[j + 1], row[j], above[j] + pairs[x, y][0]))
            best.append(row)
        partner, i, j = {}, len(rows), len(columns)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                partner[head + i] = columns[j]
        score, at, places = 1, 0, []
        for i, child in enumerate(left):
            same = i < head or i >= len(left) - tail
            if same or i in partner:
                more, found = self._matched(child, child if same else partner[i])
                score += more
                places += [at + place for place in found]
            at += self.nodes[child][3]
        self.known[a, b] = score, places
        return []


def _content(places: list[int], found: list[str], marked: list[bool], listed: list[list[int]]) -> list[int]:
    """Those of ``places`` that are in a page's articles, or on the whole page if articles hold less than half of it.

    An element that looks like furniture, other than nav and footer, is cut unless it holds most of the
    article's text, or of the page's text if no article is marked.
    """
    def size(some: list[int]) -> int:
        return sum(len(found[i]) for i in some)

    places = [i for i in places if MENU not in listed[i]]
    main = [i for i in places if marked[i]] or places
    held: dict[int, int] = {}
    for i in main:
        for element in listed[i]:
            held[element] = held.get(element, 0) + len(found[i])
    half = size(main) / 2
    plain = [i for i in places if all(held.get(element, 0) > half for element in listed[i])]
    inner = [i for i in plain if marked[i]]
    return inner if 2 * size(inner) >= size(plain) else plain


def main_text(found: list[str], marked: list[bool], listed: list[list[int]], template: set[int]) -> str:
    """A page's article from its ``blocks``: runs of text in page order, joined by an empty line.

    ``template`` holds the places of texts that belong to the site.
    """
    chosen = _content(list(range(len(found))), found, marked, listed)
    size = sum(len(found[i]) for i in chosen)
    if sum(len(found[i]) for i in chosen if i in template) <= COPY_SHARE * size:
        chosen = _content([i for i in range(len(found)) if i not in template], found, marked, listed)
    return "\n\n".join(found[i] for i in chosen)


def templates(pages: DataFrame) -> DataFrame:
    """One row (host, layout, section, template) for each kind of page with the keys that are constant in its groups.

    ``pages`` has host, layout, section and keys. Pages with the same texts count once.
    """
    groups = F.array(F.struct(F.lit("host").alias("kind"), F.lit("").alias("name")),
                     F.struct(F.lit("layout").alias("kind"), F.col("layout").cast("string").alias("name")),
                     F.struct(F.lit("section").alias("kind"), F.col("section").alias("name")))
    named = pages.where("host <> ''")
    own = (named.select("host", "layout", "section", F.array_distinct("keys").alias("keys"), F.xxhash64("keys").alias("content"))
           .dropDuplicates(["host", "content"]))
    counts = (own.groupBy("host", "layout", "section").agg(F.count("*").alias("pages"))
              .select("host", F.explode(groups).alias("group"), "pages").groupBy("host", "group").agg(F.sum("pages").alias("pages")))
    kinds = stored(own.select("host", "layout", "section", F.explode("keys").alias("key"))
                   .groupBy("host", "layout", "section", "key").count(), "key-counts")
    frequent = kinds.groupBy("host", "key").agg(F.sum("count").alias("all")).where(F.col("all") >= MIN_PAGES).drop("all")
    shared = (kinds.join(frequent, ["host", "key"]).select("host", F.explode(groups).alias("group"), "key", "count")
              .groupBy("host", "group", "key").agg(F.sum("count").alias("count")).where(F.col("count") >= MIN_PAGES)
              .join(counts, ["host", "group"]).where(F.col("count") >= MIN_SHARE * F.col("pages"))
              .groupBy("host", "group").agg(F.collect_list("key").alias("keys")))
    return (named.select("host", "layout", "section").distinct()
            .select("host", "layout", "section", F.explode(groups).alias("group")).join(shared, ["host", "group"])
            .groupBy("host", "layout", "section").agg(F.array_distinct(F.flatten(F.collect_list("keys"))).alias("template")))


def references(pages: DataFrame, kinds: DataFrame) -> DataFrame:
    """``kinds`` with ``reference``, the shape and keys of the page of each kind that holds the most constant texts.

    Of several such pages the one with the fewest elements is taken.
    """
    held = F.size(F.array_intersect("keys", "template"))
    rank = F.struct(held.alias("held"), (-F.size("shape")).alias("fewest"), F.xxhash64("keys").alias("content"))
    chosen = (pages.select("host", "layout", "section", "shape", "keys").join(kinds, ["host", "layout", "section"])
              .groupBy("host", "layout", "section").agg(F.max_by(F.struct("shape", "keys"), rank).alias("reference")))
    return kinds.join(chosen, ["host", "layout", "section"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    Null or empty html gives an empty text. Pages without a usable url have no
    host and are read without a template. Repeated rows give repeated
    results; columns besides page_id, url and html are ignored.
    """
    address = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)(?:/([^/?#]+)/)?"
    url = F.coalesce("url", F.lit(""))

    def read():
        return lambda page_id, url, host, section, page: (page_id, url, host, section, *blocks(page))

    rows = stored(map_rows(
        pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.lower(F.regexp_extract(url, address, 1)).alias("host"),
                     F.regexp_extract(url, address, 2).alias("section"), "html"),
        "page_id long, url string, host string, section string, layout long, shape array<int>, keys array<long>, "
        "found array<string>, marked array<boolean>, listed array<array<int>>", read), "page-blocks")
    kinds = stored(references(rows, stored(templates(rows), "page-templates")), "page-references")

    def start():
        matcher = TreeMatcher()

        def row(page_id, url, shape, keys, found, marked, listed, template, reference):
            nonlocal matcher
            fixed = set()
            if template:
                if len(matcher.nodes) + len(matcher.known) > MAX_SUBTREES:
                    matcher = TreeMatcher()
                constant = set(template)
                page = matcher.tree(shape, keys, constant)
                fixed = set(matcher.match(page, matcher.tree(reference["shape"], reference["keys"], constant)))
            text = main_text(found, marked, listed, fixed)
            return page_id, url, text, len(text)
        return row

    return map_rows(rows.join(kinds, ["host", "layout", "section"], "left")
                    .select("page_id", "url", "shape", "keys", "found", "marked", "listed", "template", "reference"),
                    "page_id long, url string, text string, n_chars long", start)
