"""Saved listing pages: pull the posts out of their markup.

Each page is parsed on its own, so the job is a ``mapInPandas`` over the
page table: Spark spreads pages over tasks and streams them to Python in
Arrow batches.  The standard library's lenient HTML tokenizer, with entities
decoded, gives the tags.  A small tree is built from them by HTML's own rules
for markup that is not closed properly, so fields hold what a browser would
show: some start tags end an open paragraph, list item or link, and formatting
that a block cuts off goes on inside and after it.  The contents of a
``template`` belong to the template's element.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

NOT_FOUND = "Not found"
NO_FLAIR = "No flair"

# Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Elements that carry on when a block starts or ends in their middle.
FORMATTING = set("a b big code em font i nobr s small strike strong tt u".split())

# Elements that formatting does not simply close over.
SPECIAL = set(
    "address article aside blockquote body button caption center dd details dir div dl dt fieldset figcaption figure "
    "footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup html iframe li listing main marquee menu nav noscript "
    "object ol p pre section select summary table tbody td template textarea tfoot th thead title tr ul".split()
)

# Start tags that end an open paragraph.
ENDS_PARAGRAPH = set(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr main menu nav ol p pre section summary table ul".split()
)

# Elements whose contents neither end nor continue what is open outside.  A post
# is one too, so that markup left open by one post does not tear the next apart.
CLOSED_OFF = {"template", "shreddit-post"}

# Elements that hide an open paragraph outside them.
SCOPE = {*CLOSED_OFF, *"button caption html marquee object table td th".split()}

# Start tags that end an open element of the same group, and where the search for it stops.
ITEMS = {
    **{tag: (("dd", "dt"), SPECIAL - {"address", "div", "p"} | CLOSED_OFF) for tag in ("dd", "dt")},
    "li": (("li",), SPECIAL - {"address", "div", "p"} | CLOSED_OFF),
    "option": (("option",), SPECIAL | CLOSED_OFF),
    **{tag: (("td", "th"), {"table", *CLOSED_OFF}) for tag in ("td", "th")},
    "tr": (("tr",), {"table", *CLOSED_OFF}),
}

PAGE_POST = (
    "page_id bigint, seq int, post_id string, title string, content string, "
    "score string, comments string, flair string"
)


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def text(self) -> str:
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def descendants(self) -> Iterator["Node"]:
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def inside(self, test, stop: "Node") -> bool:
        node = self.parent
        while node is not None and node is not stop:
            if test(node):
                return True
            node = node.parent
        return False


class _TreeBuilder(HTMLParser):
    """``open`` holds the open elements, outermost first; ``formatting`` those
    formatting elements that have not ended yet, with None where a closed-off element began."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.open = [self.root]
        self.formatting: list[Node | None] = []

    def _add(self, tag: str, attrs: dict) -> Node:
        node = Node(tag, attrs, self.open[-1])
        self.open[-1].children.append(node)
        return node

    def _move(self, node: Node, parent: Node) -> None:
        if node.parent is not None:
            node.parent.children = [c for c in node.parent.children if c is not node]
        node.parent = parent
        parent.children.append(node)

    def _end(self, tags: tuple[str, ...], stop: set[str]) -> bool:
        """Close the nearest open element among ``tags``, unless one in ``stop`` lies inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return True
            if self.open[i].tag in stop:
                break
        return False

    def _resume(self) -> None:
        """Open anew the formatting that was cut off."""
        first = len(self.formatting)
        while first and self.formatting[first - 1] is not None and self.formatting[first - 1] not in self.open:
            first -= 1
        for i in range(first, len(self.formatting)):
            self.formatting[i] = self._add(self.formatting[i].tag, self.formatting[i].attrs)
            self.open.append(self.formatting[i])

    def _end_formatting(self, tag: str) -> bool:
        """End a formatting element.  A block that began inside it moves out, and its
        contents keep the formatting so far.  False if no such element is open."""
        for _ in range(8):
            own = next((n for n in reversed(self.formatting) if n is None or n.tag == tag), None)
            if own is None:
                return False
            if own not in self.open:
                self.formatting.remove(own)
                return True
            at = self.open.index(own)
            inner = next((i for i in range(at + 1, len(self.open)) if self.open[i].tag in SPECIAL), None)
            if inner is None:
                del self.open[at:]
                self.formatting.remove(own)
                return True
            block = last = self.open[inner]
            place = self.formatting.index(own)
            for node in self.open[inner - 1 : at : -1]:
                if node not in self.formatting:
                    self.open.remove(node)
                    continue
                again = Node(node.tag, node.attrs, None)
                self.open[self.open.index(node)] = again
                self.formatting[self.formatting.index(node)] = again
                if last is block:
                    place = self.formatting.index(again) + 1
                self._move(last, again)
                last = again
            self._move(last, self.open[at - 1])
            again = Node(own.tag, own.attrs, None)
            for child in block.children:
                if isinstance(child, Node):
                    child.parent = again
            again.children, block.children = block.children, []
            self._move(again, block)
            self.formatting.insert(place, again)
            self.formatting.remove(own)
            self.open.remove(own)
            self.open.insert(self.open.index(block) + 1, again)
        return True

    def handle_starttag(self, tag, attrs):
        if tag in ITEMS:
            self._end(*ITEMS[tag])
        if tag in ENDS_PARAGRAPH:
            self._end(("p",), SCOPE)
        if tag == "a":
            self._end_formatting("a")
        if tag not in SPECIAL:
            self._resume()
        node = self._add(tag, {k: (v if v is not None else "") for k, v in attrs})
        if tag not in VOID:
            self.open.append(node)
            if tag in FORMATTING:
                self.formatting.append(node)
            elif tag in CLOSED_OFF:
                self.formatting.append(None)

    def handle_startendtag(self, tag, attrs):
        self._resume()
        self._add(tag, {k: (v if v is not None else "") for k, v in attrs})

    def handle_endtag(self, tag):
        if tag in FORMATTING and self._end_formatting(tag):
            return
        if self._end((tag,), CLOSED_OFF) and tag in CLOSED_OFF:
            while self.formatting and self.formatting.pop() is not None:
                pass

    def handle_data(self, data):
        if data.strip():
            self._resume()
        self.open[-1].children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _first(post: Node, test, within=None) -> Node | None:
    for node in post.descendants():
        if test(node) and (within is None or node.inside(within, post)):
            return node
    return None


def _count(post: Node, location: str) -> str:
    marked = _first(
        post,
        lambda n: n.tag == "faceplate-number",
        lambda a: a.attrs.get("data-post-click-location") == location,
    )
    if marked is None:
        return NOT_FOUND
    return marked.attrs.get("number") or marked.text().strip()


def post_fields(post: Node) -> tuple[str, str, str, str, str]:
    """(title, content, score, comments, flair) of one post element."""
    title = _first(post, lambda n: n.tag == "a" and n.attrs.get("slot") == "title")
    body = _first(
        post,
        lambda n: n.tag == "div" and n.has_class("md"),
        lambda a: a.tag == "a" and a.attrs.get("slot") == "text-body",
    )
    if body is None:
        content = NOT_FOUND
    else:
        content = "\n".join(p.text().strip() for p in body.descendants() if p.tag == "p")
    flair = _first(post, lambda n: n.has_class("flair-content"), lambda a: a.tag == "shreddit-post-flair")
    return (
        title.text().strip() if title is not None else NOT_FOUND,
        content,
        _count(post, "vote"),
        _count(post, "comments-button"),
        flair.text().strip() if flair is not None else NO_FLAIR,
    )


def page_posts(html: str) -> list[tuple]:
    """(seq, post_id, title, content, score, comments, flair) per post element
    with a non-empty id, in document order."""
    root = parse_html(html)
    posts = [n for n in root.descendants() if n.tag == "shreddit-post" and n.attrs.get("id")]
    return [(i, p.attrs["id"], *post_fields(p)) for i, p in enumerate(posts)]


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["page_id", "seq", "post_id", "title", "content", "score", "comments", "flair"]
    for pdf in batches:
        rows = [(pid, *post) for pid, html in zip(pdf["page_id"], pdf["html"]) for post in page_posts(html)]
        yield pd.DataFrame(rows, columns=cols)


def extract_posts(pages: DataFrame) -> DataFrame:
    """One row per post element with an id on every page."""
    return pages.select("page_id", "html").mapInPandas(_extract, PAGE_POST)
