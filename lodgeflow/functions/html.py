"""Lenient HTML trees and CSS selection, used inside Spark tasks.

Spark has no HTML reader, so page extraction parses each page with the
standard library's ``html.parser`` inside ``mapInArrow``.  This module is
that per-page helper: a tolerant tree builder (void and unclosed tags,
stray end tags) and the CSS subset the selector profiles use: tag,
``.class``, ``#id``, ``[a]``, ``[a='v']``, ``[a*='v']``, ``[a$='v']``,
``[a^='v']``, descendant, child (``>``), adjacent sibling (``+``),
``:first-child``, ``:last-child`` and comma lists.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split())
RAW_TEXT_TAGS = frozenset(("script", "style", "template"))


class Node:
    """An element.  ``page`` lists all elements in document order; this one's descendants follow it there, up to ``end``."""
    __slots__ = ("tag", "attrs", "children", "parent", "page", "place", "end")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent
        self.page: list[Node] = [] if parent is None else parent.page
        self.place = len(self.page)
        self.end: int | None = None
        self.page.append(self)

    # -- navigation --------------------------------------------------------------
    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]

    def iter_descendants(self) -> list[Node]:
        """Descendant elements in document order (pre-order)."""
        return self.page[self.place + 1:self.end]

    # -- text --------------------------------------------------------------------
    def text_nodes(self, hidden: Collection[str] = RAW_TEXT_TAGS) -> list[str]:
        """Text nodes in document order, skipping the content of hidden elements: by default script, style and template."""
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[:]
        out: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
            elif item.tag not in hidden or item is self:
                stack.extend(reversed(item.children))
        return out

    def raw_text(self) -> str:
        """All text content, raw-text elements included (script bodies)."""
        out: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(out)

    def get_text(self, sep: str = "", strip: bool = False) -> str:
        parts = self.text_nodes()
        if strip:
            parts = [p.strip() for p in parts]
            parts = [p for p in parts if p]
        return sep.join(parts)

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()


#: A start tag ends these open elements, up to the nearest element that may hold its kind.
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), "option": (("option",), ("select", "datalist")),
    "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "p": (("p",), ("div", "li", "td", "section", "article")),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "tr": (("tr",), ("table",)),
}


# Tags as most pages write them: quoted attributes set apart by spaces.  One match reads such a tag; HTMLParser reads all others.
_PLAIN_START = re.compile(r"""<([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\n]+[a-zA-Z][a-zA-Z0-9:_-]*=(?:"[^"]*"|'[^']*'))*)[ \t\n]*>""")
_PLAIN_ATTRIBUTE = re.compile(r"""([a-zA-Z][a-zA-Z0-9:_-]*)=("[^"]*"|'[^']*')""")
_PLAIN_END = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")
#: Elements whose content HTMLParser may have to read as text.
TEXT_ONLY_TAGS = frozenset("script style textarea title iframe noembed noframes noscript plaintext xmp".split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def updatepos(self, i, j):
        """Keep no count of lines: nobody asks where a tag stood."""
        return j

    def parse_starttag(self, i):
        plain = _PLAIN_START.match(self.rawdata, i)
        if plain is None or (tag := plain[1].lower()) in TEXT_ONLY_TAGS:
            return super().parse_starttag(i)
        self.handle_starttag(tag, [(name.lower(), unescape(value[1:-1])) for name, value in _PLAIN_ATTRIBUTE.findall(plain[2])])
        return plain.end()

    def parse_endtag(self, i):
        plain = _PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if plain is None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1].lower())
        return plain.end()

    def _end_implied(self, tag):
        ended, holders = IMPLIED_ENDS[tag]
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in holders:
                return
            if self.stack[i].tag in ended:
                del self.stack[i:]
                return

    def handle_starttag(self, tag, attrs):
        if tag in IMPLIED_ENDS:
            self._end_implied(tag)
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        parent = self.stack[-1]
        parent.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(data)


def parse_html(html: str) -> Node:
    """Parse leniently; whatever was read before an error is kept."""
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:  # a malformed tail leaves the tree built so far
        pass
    for node in reversed(builder.root.page):  # an element ends where its last descendant does
        if node.end is None:
            node.end = node.place + 1
        if node.parent is not None and node.parent.end is None:
            node.parent.end = node.end
    return builder.root


# ---------------------------------------------------------------------------------
# Selectors
# ---------------------------------------------------------------------------------

_TOKEN = re.compile(
    r"""\s*(?P<comb>[>+~])\s*
      | (?P<ws>\s+)
      | (?P<tag>\*|[A-Za-z][\w-]*)
      | \.(?P<cls>-?[_A-Za-z][\w-]*)
      | \#(?P<id>[\w-]+)
      | \[\s*(?P<attr>[\w:-]+)\s*(?:(?P<op>[*$^~|]?=)\s*(?P<val>'[^']*'|"[^"]*"|[^\]\s]+)\s*)?\]
      | :(?P<pseudo>first-child|last-child)
    """,
    re.X,
)


class _Compound:
    __slots__ = ("tag", "classes", "id", "attrs", "pseudos")

    def __init__(self):
        self.tag: str | None = None
        self.classes: list[str] = []
        self.id: str | None = None
        self.attrs: list[tuple[str, str | None, str | None]] = []
        self.pseudos: list[str] = []

    def matches(self, node: Node) -> bool:
        if self.tag and self.tag != "*" and node.tag != self.tag:
            return False
        if self.id is not None and node.attrs.get("id") != self.id:
            return False
        if self.classes:
            have = node.classes()
            if any(c not in have for c in self.classes):
                return False
        for name, op, val in self.attrs:
            if name not in node.attrs:
                return False
            actual = node.attrs[name]
            if op is None:
                continue
            if op == "=" and actual != val:
                return False
            if op == "*=" and (not val or val not in actual):
                return False
            if op == "$=" and (not val or not actual.endswith(val)):
                return False
            if op == "^=" and (not val or not actual.startswith(val)):
                return False
            if op == "~=" and val not in actual.split():
                return False
            if op == "|=" and not (actual == val or actual.startswith(val + "-")):
                return False
        for p in self.pseudos:
            siblings = node.parent.elements() if node.parent is not None else [node]
            if p == "last-child" and siblings[-1] is not node:
                return False
            if p == "first-child" and siblings[0] is not node:
                return False
        return True


def _split_commas(selector: str) -> list[str]:
    parts, depth, quote, cur = [], 0, None, []
    for ch in selector:
        if quote:
            quote = None if ch == quote else quote
        elif ch in "'\"":
            quote = ch
        elif ch == "[":
            depth += 1
        elif ch == "]":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
            continue
        cur.append(ch)
    parts.append("".join(cur))
    return [p.strip() for p in parts if p.strip()]


class Selector:
    """A parsed selector: alternatives of (compound, combinator) chains."""

    def __init__(self, text: str):
        self.text = text
        self.alternatives = [self._parse_complex(p) for p in _split_commas(text)]
        lasts = [chain[-1][1] for chain in self.alternatives if chain]
        # what every match has, looked at first: one of these tags, or one of these attributes
        self.tags = frozenset(c.tag for c in lasts) if all(c.tag not in (None, "*") for c in lasts) else None
        self.attrs = frozenset("class" if c.classes else "id" if c.id is not None else c.attrs[0][0] for c in lasts) if all(
            c.classes or c.id is not None or c.attrs for c in lasts) else None

    @staticmethod
    def _parse_complex(text: str) -> list[tuple[str, _Compound]]:
        chain: list[tuple[str, _Compound]] = []
        pending = " "
        current: _Compound | None = None
        pos = 0
        text = text.strip()
        while pos < len(text):
            m = _TOKEN.match(text, pos)
            if not m or m.end() == pos:
                raise ValueError(f"unsupported selector: {text!r}")
            pos = m.end()
            if m.group("comb") or m.group("ws"):
                if current is not None:
                    chain.append((pending, current))
                    current = None
                pending = m.group("comb") or " "
                continue
            if current is None:
                current = _Compound()
            if m.group("tag"):
                current.tag = m.group("tag").lower()
            elif m.group("cls"):
                current.classes.append(m.group("cls"))
            elif m.group("id"):
                current.id = m.group("id")
            elif m.group("attr"):
                val = m.group("val")
                if val is not None and val[:1] in "'\"":
                    val = val[1:-1]
                current.attrs.append((m.group("attr").lower(), m.group("op"), val))
            elif m.group("pseudo"):
                current.pseudos.append(m.group("pseudo"))
        if current is not None:
            chain.append((pending, current))
        return chain

    @staticmethod
    def _match_chain(node: Node, chain: list[tuple[str, _Compound]], i: int) -> bool:
        comb, comp = chain[i]
        if not comp.matches(node):
            return False
        if i == 0:
            return True
        if comb == " ":
            anc = node.parent
            while anc is not None and anc.tag != "#document":
                if Selector._match_chain(anc, chain, i - 1):
                    return True
                anc = anc.parent
            return False
        if comb == ">":
            anc = node.parent
            return anc is not None and anc.tag != "#document" and Selector._match_chain(anc, chain, i - 1)
        siblings = node.parent.elements() if node.parent is not None else []
        idx = next((k for k, s in enumerate(siblings) if s is node), -1)
        if comb == "+":
            return idx > 0 and Selector._match_chain(siblings[idx - 1], chain, i - 1)
        if comb == "~":
            return any(Selector._match_chain(s, chain, i - 1) for s in siblings[:max(idx, 0)])
        return False

    def matches(self, node: Node) -> bool:
        return any(self._match_chain(node, chain, len(chain) - 1) for chain in self.alternatives if chain)

    def select(self, scope: Node, limit: int | None = None) -> list[Node]:
        """Matching descendants of ``scope`` in document order."""
        out, nodes = [], scope.iter_descendants()
        if self.tags is not None:
            nodes = [node for node in nodes if node.tag in self.tags]
        if self.attrs is not None:
            nodes = [node for node in nodes if not self.attrs.isdisjoint(node.attrs)]
        for node in nodes:
            if self.matches(node):
                out.append(node)
                if limit is not None and len(out) >= limit:
                    break
        return out

    def select_one(self, scope: Node) -> Node | None:
        found = self.select(scope, limit=1)
        return found[0] if found else None


_CACHE: dict[str, Selector] = {}


def selector(text: str) -> Selector:
    """Parsed selectors are cached per worker process."""
    sel = _CACHE.get(text)
    if sel is None:
        sel = _CACHE[text] = Selector(text)
    return sel
