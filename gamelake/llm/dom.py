"""Web pages as trees of blocks, with features for telling main text from the rest."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track".split())
HIDDEN = set("head title script style noscript template iframe svg object select textarea button".split())
#: What can stand in a head. Its end tag may be left out; anything else ends it.
IN_HEAD = set("base basefont bgsound head link meta noscript script style template title".split())
#: Elements that end an open paragraph, and those that end an open one of their kind.
ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)
ENDS_OWN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("ul ol dl table article section div body".split())

MAIN_TAGS = set("article main".split())
SIDE_TAGS = set("nav header footer aside form menu dialog".split())
MAIN_WORDS = set("article body content entry main post story text".split())
SIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb comment comments consent cookie disqus footer form header login menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related reply search share sidebar signup "
    "social sponsor sponsored subscribe widget".split()
)
FEATURES = (
    "depth is_text main_tag side_tag main_word side_word under_main under_side heading paragraph list_item "
    "chars link_share chars_per_node place siblings alike"
).split()


class Node:
    __slots__ = ("tag", "parent", "children", "text", "links", "words")

    def __init__(self, tag: str, parent: int, words: set[str]):
        self.tag, self.parent, self.words = tag, parent, words
        self.children: list[int] = []
        self.text: list[str] = []
        self.links = 0


class Page(HTMLParser):
    """The blocks of a page in their order. Each run of text between two
    boundaries of blocks is a node "#text" below its element. Elements that
    are never shown are left out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1, set())]
        self.open = [0]
        self.run: Node | None = None
        self.hidden: list[str] = []
        self.in_link = 0
        self.feed(html)
        self.close()

    def add(self, tag: str, words: set[str]) -> Node:
        node = Node(tag, self.open[-1], words)
        self.nodes[node.parent].children.append(len(self.nodes))
        self.nodes.append(node)
        return node

    def end_open(self, tags: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[i]].tag
            if tag in tags:
                del self.open[i:]
                return
            if tag in SCOPES:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden == ["head"] and tag not in IN_HEAD:
            self.hidden = []
        if tag in HIDDEN:
            self.hidden.append(tag)
        if self.hidden:
            return
        if tag == "br":
            self.handle_data(" ")
        elif tag in INLINE:
            self.in_link += tag == "a"
        elif tag not in VOID or tag == "hr":
            self.run, self.in_link = None, 0
            if tag in ENDS_PARAGRAPH:
                self.end_open({"p"})
            if tag in ENDS_OWN:
                self.end_open(ENDS_OWN[tag])
            if tag != "hr":
                named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
                self.add(tag, set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", named).lower())))
                self.open.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
        elif tag in INLINE:
            self.in_link = max(0, self.in_link - (tag == "a"))
        else:
            self.run, self.in_link = None, 0
            for i in range(len(self.open) - 1, 0, -1):
                if self.nodes[self.open[i]].tag == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and not data.isspace():
            self.hidden = []
        if self.hidden:
            return
        if self.run is None:
            if data.isspace():
                return
            self.run = self.add("#text", set())
        self.run.text.append(data)
        if self.in_link:
            self.run.links += len(data)

    def features(self) -> np.ndarray:
        """One row of FEATURES for each node."""
        nodes = self.nodes
        chars = [sum(map(len, n.text)) for n in nodes]
        links, sizes = [n.links for n in nodes], [1] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            up = nodes[i].parent
            chars[up] += chars[i]
            links[up] += links[i]
            sizes[up] += sizes[i]
        rows = [[0.0] * len(FEATURES)]
        tags = [[nodes[c].tag for c in n.children] for n in nodes]
        places = {c: k for n in nodes for k, c in enumerate(n.children)}
        for i, n in enumerate(nodes[1:], 1):
            up, around = rows[n.parent], tags[n.parent]
            main_tag, side_tag = n.tag in MAIN_TAGS, n.tag in SIDE_TAGS
            main_word, side_word = bool(n.words & MAIN_WORDS), bool(n.words & SIDE_WORDS)
            rows.append(
                [
                    up[0] + 1,
                    n.tag == "#text",
                    main_tag,
                    side_tag,
                    main_word,
                    side_word,
                    up[6] or main_tag or main_word,
                    up[7] or side_tag or side_word,
                    n.tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
                    n.tag == "p",
                    n.tag == "li",
                    chars[i],
                    links[i] / max(1, chars[i]),
                    chars[i] / sizes[i],
                    places[i] / len(around),
                    len(around),
                    around.count(n.tag) / len(around),
                ]
            )
        return np.array(rows, dtype=np.float64)
