"""Selecting raw strings out of captured HTML pages.

Spark has no HTML reader, so each page is parsed once, inside
``mapInArrow``, with the lenient tree builder of
:mod:`lodgeflow.functions.html`.  Only raw strings leave Python: every
typing, cleaning and matching step after this is a native expression.

Selector profiles (``extract_profiles``: source, field, selector, mode,
attr) say where each field sits on each site.  They are a small dimension,
read once with a size check and shipped to the tasks inside the closure.
A page that cannot be parsed yields nothing and never fails its task.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions.common import dimension_rows
from lodgeflow.functions.html import Node, parse_html, selector
from lodgeflow.session import ship_package
from lodgeflow.sources.tables import spread_slow_rows

JSONLD_TYPE = "application/ld+json"

#: Rows that a task turns into Python objects at a time.
ROWS_AT_ONCE = 64


@dataclass(frozen=True)
class Rule:
    """Where one field sits: a CSS selector and how to read the match."""
    selector: str
    mode: str = "text"      # text | attr | list | state | joined
    attr: str | None = None


def load_profiles(profiles: DataFrame) -> dict[str, dict[str, Rule]]:
    """``{source: {field: Rule}}`` from the profile dimension (first row per source and field)."""
    rows = dimension_rows(profiles, "source", "field", "selector", "mode", "attr")
    out: dict[str, dict[str, Rule]] = {}
    for r in sorted(rows, key=lambda r: (r["source"] or "", r["field"] or "", r["selector"] or "")):
        if r["source"] is None or r["field"] is None or r["selector"] is None:
            continue
        out.setdefault(r["source"], {}).setdefault(r["field"], Rule(r["selector"], r["mode"] or "text", r["attr"]))
    return out


# ---------------------------------------------------------------------------------
# Reading one matched element
# ---------------------------------------------------------------------------------

def node_text(node: Node) -> str:
    """Text nodes of the element, each stripped, joined with no separator."""
    return node.get_text("", strip=True)


def node_joined_text(node: Node) -> str:
    """Text nodes of the element, each stripped, empty ones dropped, joined by one space."""
    return node.get_text(" ", strip=True)


def visible_texts(root: Node) -> list[str]:
    """Distinct text nodes of a page outside scripts and styles, in document order; blank ones are left out."""
    return list(dict.fromkeys(text for text in root.text_nodes(hidden=("script", "style")) if text.strip()))


def next_state(node: Node | None) -> str:
    """State of a pagination control: absent, disabled (attribute or class) or enabled."""
    if node is None:
        return "absent"
    if "disabled" in node.attrs or any("disabled" in c for c in node.classes()):
        return "disabled"
    return "enabled"


def read_rule(scope: Node, rule: Rule):
    sel = selector(rule.selector)
    if rule.mode == "list":
        return [node_text(n) for n in sel.select(scope)]
    if rule.mode == "state":
        return next_state(sel.select_one(scope))
    found = sel.select_one(scope)
    if found is None:
        return None
    if rule.mode == "attr":
        return found.attrs.get(rule.attr or "")
    if rule.mode == "joined":
        return node_joined_text(found)
    return node_text(found)


def jsonld_blocks(scope: Node) -> list[str]:
    """Raw text of every JSON-LD script inside ``scope``, in document order."""
    return [n.raw_text() for n in scope.iter_descendants()
            if n.tag == "script" and n.attrs.get("type", "").strip().lower() == JSONLD_TYPE]


# ---------------------------------------------------------------------------------
# The page scan
# ---------------------------------------------------------------------------------

def _field_type(mode: str) -> T.DataType:
    return T.ArrayType(T.StringType()) if mode == "list" else T.StringType()


def _emit(batch: pa.RecordBatch, carry: tuple[str, ...], source_rows: list[int], computed: list[dict],
          computed_schema: pa.Schema) -> pa.RecordBatch:
    """Output batch: carried input columns (taken by row index, types unchanged) then computed ones."""
    take = pa.array(source_rows, type=pa.int32())
    arrays = [batch.column(c).take(take) for c in carry]
    fields = [batch.schema.field(c) for c in carry]
    for f in computed_schema:
        arrays.append(pa.array([r.get(f.name) for r in computed], type=f.type))
        fields.append(f)
    return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.ArrayType):
        return pa.list_(_arrow_type(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dtype.fields])
    return {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
            T.DoubleType: pa.float64(), T.BooleanType: pa.bool_()}[type(dtype)]


def map_rows(df: DataFrame, inputs: tuple[str, ...], carry: tuple[str, ...], computed: T.StructType,
             per_row, spread_on: str | None = None) -> DataFrame:
    """Run ``per_row(row) -> list[dict]`` on every input row inside ``mapInArrow``.

    ``row`` is a dict of the ``inputs`` columns only; each returned dict
    becomes one output row holding the carried columns (Arrow arrays taken
    by index, never converted to Python, so their types are unchanged) and
    the ``computed`` fields.  A row whose function raises yields nothing.
    A batch is worked off in small parts, so that a task holds the texts,
    trees and results of few rows at a time, however large its batches are.
    """
    needed = list(dict.fromkeys([*carry, *inputs]))
    src = df.select(*needed)
    if spread_on is not None:
        src = spread_slow_rows(src, spread_on)
    arrow_computed = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in computed.fields])
    out_schema = T.StructType([src.schema[c] for c in carry] + computed.fields)

    def run(batches):
        for batch in (whole.slice(start, ROWS_AT_ONCE) for whole in batches for start in range(0, whole.num_rows, ROWS_AT_ONCE)):
            cols = {name: batch.column(name).to_pylist() for name in inputs}
            idx: list[int] = []
            rows: list[dict] = []
            for i in range(batch.num_rows):
                row = {name: cols[name][i] for name in inputs}
                try:
                    produced = per_row(row)
                except Exception:  # input this helper cannot read yields nothing
                    produced = []
                for r in produced:
                    idx.append(i)
                    rows.append(r)
            yield _emit(batch, carry, idx, rows, arrow_computed)

    ship_package(df.sparkSession)
    return src.mapInArrow(run, out_schema)


def map_pages(pages: DataFrame, carry: tuple[str, ...], computed: T.StructType, per_page) -> DataFrame:
    """:func:`map_rows` over pages: ``per_page`` sees ``page_id``, ``html`` and ``source`` when present."""
    inputs = ("page_id", "html", *[c for c in ("source",) if c in pages.columns])
    return map_rows(pages, inputs, carry, computed, per_page, spread_on="page_id")


def scan_pages(pages: DataFrame, profiles: dict[str, dict[str, Rule]], *,
               item_field: str | None, fields: dict[str, str], page_fields: dict[str, str] | None = None,
               list_fields: tuple[str, ...] = (), with_card_text: bool = False, with_jsonld: bool = False,
               max_items: int | None = None, carry: tuple[str, ...] = ("page_id",),
               extras: dict | None = None, keep_unparsed: bool = False) -> DataFrame:
    """One row per parsed page: carried columns, page-level values and an array of matched items.

    ``item_field`` names the profile field whose selector finds the items
    (cards, reviews); ``None`` means the page has no items.  ``fields`` maps
    output names to profile fields read inside each item, ``page_fields``
    output names to profile fields read on the whole page (a profile field
    named ``next`` is read as a pagination state).  Values are NULL when the
    source's profile lacks the field.  ``n_items`` counts every matched
    item; at most ``max_items`` are returned.  Pages whose source has no
    profile (or no item selector, when items are asked for) yield nothing.
    ``extras`` maps further output names to ``(type, fn(page) -> value)``,
    computed in the same pass from the page's row and its parsed ``tree``.  ``keep_unparsed`` also
    emits a bare row (no items, NULL values) for a page that can't be read, so
    failed captures stay visible without a second read of the table.
    """
    page_fields = page_fields or {}
    extras = extras or {}

    def ftype(name: str) -> T.DataType:
        return _field_type("list" if name in list_fields else "text")

    item_struct = [T.StructField("item_pos", T.IntegerType())]
    item_struct += [T.StructField(o, ftype(o)) for o in fields]
    if with_card_text:
        item_struct.append(T.StructField("card_text", T.StringType()))
    if with_jsonld:
        item_struct.append(T.StructField("jsonld", T.ArrayType(T.StringType())))
    computed = T.StructType(
        [T.StructField("n_items", T.IntegerType())]
        + [T.StructField(o, ftype(o)) for o in page_fields]
        + [T.StructField("items", T.ArrayType(T.StructType(item_struct)))]
        + [T.StructField(name, dtype) for name, (dtype, _fn) in extras.items()]
    )

    def rule_for(profile: dict[str, Rule], name: str, out_name: str) -> Rule | None:
        rule = profile.get(name)
        if rule is None:
            return None
        if name == "next":
            return Rule(rule.selector, "state")
        if out_name in list_fields:
            return Rule(rule.selector, "list")
        return rule

    def per_page(page: dict) -> list[dict]:
        profile = profiles.get(page.get("source"))
        html = page["html"]
        if profile is None or html is None:
            return []
        if item_field is not None and item_field not in profile:
            return []
        root = page["tree"] = parse_html(html)
        row: dict = {}
        for out_name, name in page_fields.items():
            rule = rule_for(profile, name, out_name)
            row[out_name] = read_rule(root, rule) if rule is not None else (
                "absent" if name == "next" else None)
        found = selector(profile[item_field].selector).select(root) if item_field is not None else []
        row["n_items"] = len(found)
        items = []
        for pos, node in enumerate(found if max_items is None else found[:max_items]):
            item = {"item_pos": pos}
            for out_name, name in fields.items():
                rule = rule_for(profile, name, out_name)
                item[out_name] = read_rule(node, rule) if rule is not None else None
            if with_card_text:
                item["card_text"] = node_joined_text(node)
            if with_jsonld:
                item["jsonld"] = jsonld_blocks(node)
            items.append(item)
        row["items"] = items
        for name, (_dtype, fn) in extras.items():
            row[name] = fn(page)
        return [row]

    def every_page(page: dict) -> list[dict]:
        try:
            return per_page(page) or [{}]
        except Exception:  # markup that this helper cannot read
            return [{}]

    return map_pages(pages, carry, computed, every_page if keep_unparsed else per_page)


def card_values(page: str | Node | None, profile: dict[str, Rule], item_field: str, fields: tuple[str, ...]) -> list[tuple]:
    """The text of each field in each element of a page, html or parsed, that the item selector finds; none for markup that can't be read."""
    if page is None or item_field not in profile:
        return []
    try:
        items = selector(profile[item_field].selector).select(parse_html(page) if isinstance(page, str) else page)
        return [tuple(read_rule(item, profile[field]) if field in profile else None for field in fields) for item in items]
    except Exception:  # as in every page scan, such a page gives nothing
        return []


def compare_cards(pages: DataFrame, old: dict[str, dict[str, Rule]], new: dict[str, dict[str, Rule]], fields: tuple[str, ...]) -> DataFrame:
    """Rows (page_id, source, cards, differences): the cards that either profile finds, and the fields on which both differ.

    Cards go by their position.  An empty value counts as none.
    """
    difference = T.StructType([T.StructField("item_pos", T.IntegerType()), *[T.StructField(n, T.StringType()) for n in ("field", "old", "new")]])
    computed = T.StructType([T.StructField("cards", T.LongType()), T.StructField("differences", T.ArrayType(difference))])

    def per_page(page: dict) -> list[dict]:
        profiles = [rules.get(page["source"], {}) for rules in (old, new)]
        root = parse_html(page["html"]) if page["html"] is not None and any("item" in profile for profile in profiles) else None
        before = card_values(root, profiles[0], "item", fields)
        after = before if profiles[0] == profiles[1] else card_values(root, profiles[1], "item", fields)
        none = (None,) * len(fields)
        found = [{"item_pos": pos, "field": field, "old": a or None, "new": b or None}
                 for pos, pair in enumerate(zip_longest(before, after, fillvalue=none)) for field, a, b in zip(fields, *pair) if (a or None) != (b or None)]
        return [{"cards": max(len(before), len(after)), "differences": found}]

    return map_pages(pages, ("page_id", "source"), computed, per_page)


def selector_matches(pages: DataFrame, profiles: dict[str, dict[str, Rule]], places: dict[str, dict[str, str | None]]) -> DataFrame:
    """Rows (source, fetched_at, field, places, matched): how often each page's selectors find an element.

    ``places`` gives for each page kind the fields to look for and where: on
    the page (None) or in each element that another field's selector finds.
    """
    computed = T.StructType([T.StructField("field", T.StringType()), T.StructField("places", T.LongType()),
                             T.StructField("matched", T.LongType())])

    def per_page(page: dict) -> list[dict]:
        profile, wanted = profiles.get(page["source"], {}), places.get(page["page_kind"], {})
        root, out = parse_html(page["html"]), []
        scopes = {None: [root]}
        for field, scope in wanted.items():
            if field not in profile or (scope is not None and scope not in profile):
                continue
            if scope not in scopes:
                scopes[scope] = selector(profile[scope].selector).select(root)
            find = selector(profile[field].selector)
            if scopes[scope]:
                out.append({"field": field, "places": len(scopes[scope]),
                            "matched": sum(find.select_one(node) is not None for node in scopes[scope])})
        return out

    return map_rows(pages, ("html", "source", "page_kind"), ("page_id", "source", "fetched_at"), computed, per_page, spread_on="page_id")


def explode_items(scanned: DataFrame, *page_cols: str) -> DataFrame:
    """One row per item of a page scan, with ``page_id`` and the named page columns."""
    return scanned.select("page_id", *page_cols, F.explode("items").alias("it")).select(
        "page_id", *page_cols, "it.*")


# ---------------------------------------------------------------------------------
# Statistics tables, links and catalogue entries (fixed page layouts)
# ---------------------------------------------------------------------------------

def _cell_text(node: Node) -> str:
    return "".join(node.text_nodes()).strip()


TABLE_ROW = T.StructType([
    T.StructField("table_no", T.IntegerType()), T.StructField("row_no", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StringType())), T.StructField("cells", T.ArrayType(T.StringType())),
])


def html_table_rows(pages: DataFrame, carry: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Every data row of every HTML table, with its table's header texts.

    Tables, their ``tr`` rows (in thead, tbody or neither) and their th/td
    cells are found in document order, nested ones included; ``table_no``
    and ``row_no`` count from 0.  Row 0 of a table is its header and is not
    emitted itself.  A cell's text is its text nodes joined and trimmed.
    """
    def per_page(page: dict) -> list[dict]:
        if page["html"] is None:
            return []
        root = parse_html(page["html"])
        out = []
        tables = [n for n in root.iter_descendants() if n.tag == "table"]
        for t_no, table in enumerate(tables):
            rows = [n for n in table.iter_descendants() if n.tag == "tr"]
            if not rows:
                continue
            headers = [_cell_text(c) for c in rows[0].iter_descendants() if c.tag in ("td", "th")]
            for r_no, tr in enumerate(rows[1:], start=1):
                cells = [_cell_text(c) for c in tr.iter_descendants() if c.tag in ("td", "th")]
                out.append({"table_no": t_no, "row_no": r_no, "headers": headers, "cells": cells})
        return out

    return map_pages(pages, carry, TABLE_ROW, per_page)


LINK = T.StructType([
    T.StructField("link_no", T.IntegerType()), T.StructField("href", T.StringType()),
    T.StructField("text", T.StringType()),
])


def html_links(pages: DataFrame, carry: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Every ``a`` element of a page: ``link_no`` (0-based, document order), href and text."""
    def per_page(page: dict) -> list[dict]:
        if page["html"] is None:
            return []
        root = parse_html(page["html"])
        links = [n for n in root.iter_descendants() if n.tag == "a"]
        return [{"link_no": no, "href": a.attrs.get("href"), "text": node_text(a)}
                for no, a in enumerate(links)]

    return map_pages(pages, carry, LINK, per_page)


def fixed_items(pages: DataFrame, item_selector: str, fields: dict[str, Rule],
                carry: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Items found by one fixed selector on every page, with fields read by fixed rules."""
    profiles = {"*": {"item": Rule(item_selector), **fields}}
    renamed = tuple(f"_page_{c}" if c == "source" else c for c in carry)
    keyed = pages.select(*[F.col(c).alias(r) for c, r in zip(carry, renamed)], "html",
                         F.lit("*").alias("source"))
    scanned = scan_pages(keyed, profiles, item_field="item", fields={k: k for k in fields}, carry=renamed)
    items = explode_items(scanned, *[c for c in renamed if c != "page_id"])
    return items.withColumnsRenamed({r: c for c, r in zip(carry, renamed) if r != c})
