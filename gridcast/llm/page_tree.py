"""Block structure of web pages, and the alignment of two structures by simple tree matching."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np

#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup and not text to read.
HIDDEN = set("script style noscript template textarea title svg iframe object".split())
#: A new element of the first kind ends an open one of the second kind, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = set("html body div section article main nav aside header footer ul ol dl table form blockquote".split())
#: Elements nested deeper stand beside each other, as in browsers.
DEPTH = 256

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/a-zA-Z][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Node:
    """A block element: its tag, the words of its class, id and role, and its block elements."""

    tag: str
    names: tuple[str, ...] = ()
    children: list[Node] = field(default_factory=list)
    place: int = -1  # in the page's shape
    linked: int = 0  # characters of its own text that are links

    @property
    def label(self) -> str:
        return ".".join((self.tag, *self.names))


def read_page(html: str) -> tuple[Node, list[tuple[tuple[Node, ...], str]]]:
    """The page's root, and its blocks in order: the elements around each, outermost first, and its text.

    Character references are decoded and white space becomes single spaces. Elements left open end with
    the element around them; markup that is cut off at the end is dropped.
    """
    root = Node("#page")
    path, blocks, line, at, link = [root], [], [], 0, False

    def end_block() -> None:
        if text := " ".join(unescape("".join(line)).split()):
            blocks.append((tuple(path), text))
        line.clear()

    while found := _MARKUP.search(html, at):
        line.append(html[at : found.start()])
        if link:
            path[-1].linked += found.start() - at
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag in HIDDEN and not found[1]:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if tag in INLINE:
            if tag == "br":
                line.append(" ")
            elif tag == "a":
                link = not found[1]
            continue
        end_block()
        if found[1]:
            for i in range(len(path) - 1, 0, -1):
                if path[i].tag == tag:
                    del path[i:]
                    break
            continue
        if path[-1].tag == "p":
            path.pop()
        cut = len(path)
        for i in range(len(path) - 1, 0, -1):
            if path[i].tag in CONTAINERS:
                break
            if path[i].tag in ENDS.get(tag, ()):
                cut = i
        del path[cut:]
        names = tuple(sorted({n for m in _NAMES.finditer(found[3]) for n in re.findall("[a-z]+", (m[1] or m[2] or m[3] or "").lower())}))
        node = Node(tag, names)
        path[-1].children.append(node)
        if tag not in VOID and len(path) < DEPTH:
            path.append(node)
    line.append(html[at:])
    end_block()
    return root, blocks


def shape_of(root: Node) -> str:
    """The page's structure as text, with runs of equal neighbours as one; sets each node's place in it."""
    order = [root]
    for node in order:
        order.extend(node.children)
    shapes: dict[int, str] = {}
    for node in reversed(order):
        own = [shapes[id(child)] for child in node.children]
        kept = [s for i, s in enumerate(own) if i == 0 or own[i - 1] != s]
        shapes[id(node)] = f"{node.label}({' '.join(kept)})"
    root.place, todo = 0, [root]
    while todo:
        node = todo.pop()
        at, before = node.place + 1, None
        for child in node.children:
            shape = shapes[id(child)]
            if before is not None and shape != before:
                at += before.count("(")
            child.place, before = at, shape
            todo.append(child)
    return shapes[id(root)]


def _parsed(shape: str) -> list[tuple[str, list[int]]]:
    """Labels and children of a shape's places."""
    places, path = [], []
    for label, close in re.findall(r"([^() ]+)\(|(\))", shape):
        if close:
            path.pop()
            continue
        if path:
            places[path[-1]][1].append(len(places))
        path.append(len(places))
        places.append((label, []))
    return places


def parents_of(shape: str) -> list[int]:
    """The place around each place of a shape; -1 for the first."""
    found = [-1] * shape.count("(")
    for place, (_, children) in enumerate(_parsed(shape)):
        for child in children:
            found[child] = place
    return found


class _Matching:
    """Numbers of pairs in the best matchings of subtrees, one for each two kinds of subtree."""

    def __init__(self, left: list[tuple[str, list[int]]], right: list[tuple[str, list[int]]]):
        self.kinds: dict[tuple, int] = {}
        self.most: dict[tuple[int, int], int] = {}
        self.left, self.right = self._kinds_of(left), self._kinds_of(right)
        self.members = list(self.kinds)

    def _kinds_of(self, places: list[tuple[str, list[int]]]) -> np.ndarray:
        found = np.zeros(len(places), np.int64)
        for place in reversed(range(len(places))):
            label, children = places[place]
            found[place] = self.kinds.setdefault((label, *found[children].tolist()), len(self.kinds))
        return found

    def pairs(self, a: int, b: int) -> int:
        """Pairs in the best matching of two kinds of subtree; 0 if their labels differ."""
        if (a, b) not in self.most:
            (label, *rows), (other, *columns) = self.members[a], self.members[b]
            self.most[a, b] = 0 if label != other else 1 + int(self.until(np.array(rows, int), np.array(columns, int))[-1])
        return self.most[a, b]

    def until(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Pairs in the best matching of all ``rows`` with the first 0, 1, 2, ... ``columns``, in order."""
        best = np.zeros(len(columns) + 1, np.int64)
        if len(columns):
            different, place = np.unique(columns, return_inverse=True)
            gains = {row: np.array([self.pairs(row, column) for column in different.tolist()])[place] for row in set(rows.tolist())}
            for row in rows.tolist():
                best[1:] = np.maximum(best[1:], best[:-1] + gains[row])
                np.maximum.accumulate(best, out=best)
        return best

    def partners(self, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
        """Positions that the best matching pairs. Halving the rows finds them without storing a table."""
        found, todo = [], [(0, len(rows), 0, len(columns))]
        while todo:
            top, bottom, first, last = todo.pop()
            while top < bottom and first < last and rows[top] == columns[first]:
                found.append((top, first))
                top, first = top + 1, first + 1
            while top < bottom and first < last and rows[bottom - 1] == columns[last - 1]:
                bottom, last = bottom - 1, last - 1
                found.append((bottom, last))
            if top == bottom or first == last:
                continue
            if bottom - top == 1:
                gains = [self.pairs(int(rows[top]), int(column)) for column in columns[first:last]]
                if max(gains):
                    found.append((top, first + gains.index(max(gains))))
                continue
            half = (top + bottom) // 2
            above, below = self.until(rows[top:half], columns[first:last]), self.until(rows[half:bottom][::-1], columns[first:last][::-1])
            cut = first + int(np.argmax(above + below[::-1]))
            todo += [(top, half, first, cut), (half, bottom, cut, last)]
        return found


@lru_cache(maxsize=4096)
def align(shape: str, wrapper: str) -> dict[int, int]:
    """Simple tree matching: the largest set of pairs of places that keeps parents and order.

    Returns places of ``shape`` with their partners in ``wrapper``; partners have equal labels.
    """
    if shape == wrapper:
        return {i: i for i in range(shape.count("("))}
    left, right = _parsed(shape), _parsed(wrapper)
    matching = _Matching(left, right)
    found, todo = {}, [(0, 0)] if left[0][0] == right[0][0] else []
    while todo:
        a, b = todo.pop()
        found[a] = b
        rows, columns = left[a][1], right[b][1]
        todo += [(rows[i], columns[j]) for i, j in matching.partners(matching.left[rows], matching.right[columns])]
    return found
