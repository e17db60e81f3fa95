"""HTML trees on made-up markup, plain and broken."""

from __future__ import annotations

import random
from html.parser import HTMLParser

from lodgeflow.functions import html as H

PARTS = ["<", ">", "</", "/>", "div", "DIV", "li", "script", "title", " ", "\n", "\v", "\xa0", "=", "'", '"', "ID", "x:y", "&amp;", "&lt", "<!--", "-->",
         "<div a='1'>", "<a href=\"x&amp;y\" B='z' >", "</div>", "</a>", "</script>", "<script>", "<p>", "text", "<b a=\"1\"c='2'>", "<i a='1' A='2'>"]


def tree(html: str) -> list[tuple]:
    return [(node.tag, node.attrs, node.end, [part if isinstance(part, str) else part.place for part in node.children]) for node in H.parse_html(html).page]


def test_plain_tags_read_as_by_the_standard_parser(monkeypatch):
    rng = random.Random(5)
    pages = ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(5000)]
    trees = [tree(page) for page in pages]
    monkeypatch.setattr(H._TreeBuilder, "parse_starttag", HTMLParser.parse_starttag)
    monkeypatch.setattr(H._TreeBuilder, "parse_endtag", HTMLParser.parse_endtag)
    assert trees == [tree(page) for page in pages]


def test_plain_tags_need_no_standard_parser(monkeypatch):
    monkeypatch.setattr(HTMLParser, "parse_starttag", None)
    monkeypatch.setattr(HTMLParser, "parse_endtag", None)
    assert tree("<div id='a' class=\"b c\">x</div>")[1:] == [("div", {"id": "a", "class": "b c"}, 2, ["x"])]
