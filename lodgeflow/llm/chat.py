"""Chat formatting: records in different layouts become turns, and turns become one training text with a loss mask.

A record is a VARIANT.  A hash of its nested field paths, its fingerprint, selects the layout that tells how to read turns
from it, so a table may mix layouts.  In the text each turn stands between control strings.  What looks like a control
string inside a text is escaped, so that the turns can be read back unchanged.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Layout:
    """paths: the fields every such record has ([] marks a list); optional: those it may have.  turns: SQL over `record`."""

    paths: tuple[str, ...]
    turns: str
    optional: tuple[str, ...] = ()


def _listed(field: str, role: str, text: str) -> str:
    return (f"transform(try_variant_get(record, '$.{field}', 'array<struct<{role}: string, {text}: string>>'), "
            f"m -> named_struct('role', m.{role}, 'text', m.{text}))")


def _fields(*roles: tuple[str, str]) -> str:
    turns = (f"named_struct('role', '{role}', 'text', try_variant_get(record, '$.{field}', 'string'))" for role, field in roles)
    return f"array({', '.join(turns)})"


LAYOUTS = {
    "messages": Layout(("messages[].role", "messages[].content"), _listed("messages", "role", "content")),
    "conversations": Layout(("conversations[].from", "conversations[].value"), _listed("conversations", "from", "value")),
    "prompt": Layout(("prompt", "completion"), _fields(("user", "prompt"), ("assistant", "completion"))),
    "instruction": Layout(
        ("instruction", "output"),
        "filter(array(named_struct('role', 'system', 'text', try_variant_get(record, '$.system', 'string')), "
        "named_struct('role', 'user', 'text', concat_ws('\\n', try_variant_get(record, '$.instruction', 'string'), "
        "nullif(try_variant_get(record, '$.input', 'string'), ''))), "
        "named_struct('role', 'assistant', 'text', try_variant_get(record, '$.output', 'string'))), "
        "t -> t.role != 'system' OR t.text IS NOT NULL)", ("input", "system")),
}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _outline(paths: tuple[str, ...]) -> str:
    """The paths as one nested outline, fields in order of name, as field_paths() gives them for a record."""
    below: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        below.setdefault(name, []).extend([rest] if rest else [])
    inner = []
    for name, rest in sorted(below.items()):
        outline = _outline(tuple(rest)) if rest else ""
        inner.append(f"{name[:-2]}: ARRAY<{outline}>" if name.endswith("[]") else f"{name}: {outline}" if outline else name)
    return f"OBJECT<{', '.join(inner)}>"


def field_paths(record: Column) -> Column:
    """The nested field names of a VARIANT, without the types of its values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9, ]+\))?(?=[,>])", "")


def fingerprint(record: Column) -> Column:
    return F.sha2(field_paths(record), 256)


def fingerprints(layout: Layout) -> list[str]:
    """Those of all records of a layout: with any of its optional fields, and with its list empty."""
    found = []
    for n in range(len(layout.optional) + 1):
        for extra in combinations(layout.optional, n):
            found.append(_outline(layout.paths + extra))
    if "[]" in layout.paths[0]:
        found.append(f"OBJECT<{layout.paths[0].partition('[]')[0]}: ARRAY<VOID>>")
    return [hashlib.sha256(x.encode()).hexdigest() for x in found]


def _escape(text: Column) -> Column:
    """One more backslash in every < \\...\\ |, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_line(role: Column) -> Column:
    """A role ends with its line, so a line break in it is written %0A."""
    return _escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role(line: Column) -> Column:
    return F.replace(F.replace(_unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(records: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Adds fingerprint, layout, formatted and loss_spans to rows that have a VARIANT column record, which is dropped.

    loss_spans are the places (code points, end exclusive) of the trained role's texts.  A missing role or text counts as
    empty.  A record of unknown layout keeps its row and fingerprint; its layout, formatted and loss_spans are null.
    """
    known = {name: fingerprints(layout) for name, layout in LAYOUTS.items()}
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for name, own in known.items():
        layout = F.when(F.col("fingerprint").isin(own), F.lit(name)).otherwise(layout)
        turns = F.when(F.col("fingerprint").isin(own), F.expr(LAYOUTS[name].turns)).otherwise(turns)
    roles = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    clean = F.transform(turns, lambda t: F.struct(
        F.coalesce(roles[F.coalesce(t["role"], F.lit(""))], t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    pieces = F.transform(F.col("_turns"), lambda t: F.struct(
        (t["role"] == trained_role).alias("trained"),
        F.concat(F.lit(BEGIN), _role_line(t["role"]), F.lit("\n")).alias("head"), _escape(t["text"]).alias("text")))
    sizes = F.transform("_pieces", lambda p: F.length(p["head"]) + F.length(p["text"]) + len(END) + 1)
    spans = F.transform("_pieces", lambda p, i: F.struct(p["trained"].alias("trained"), (
        F.aggregate(F.slice("_sizes", F.lit(1), i), F.lit(0), lambda a, b: a + b) + F.length(p["head"])).alias("start"),
        F.length(p["text"]).alias("size")))
    return (
        records.withColumn("fingerprint", fingerprint(F.col("record")))
        .withColumn("layout", layout).withColumn("_turns", clean).drop("record")
        .withColumn("_pieces", pieces).withColumn("_sizes", sizes)
        .withColumn("formatted", F.when(F.col("_pieces").isNotNull(), F.array_join(F.transform(
            "_pieces", lambda p: F.concat(p["head"], p["text"], F.lit(END + "\n"))), "")))
        .withColumn("loss_spans", F.transform(F.filter(spans, lambda s: s["trained"]), lambda s: F.struct(
            s["start"].alias("start"), (s["start"] + s["size"]).alias("end"))))
        .drop("_turns", "_pieces", "_sizes"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text, as they were before."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 2**31 - 2)
    return F.transform(blocks, lambda b: F.struct(
        _role(F.substring_index(b, "\n", 1)).alias("role"),
        _unescape(F.regexp_replace(b, r"\A[^\n]*\n|<\|im_end\|>\n\z", "")).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: _unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_records(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, record) from one row for each turn (conv_id, turn, role, text).

    Turns go by number, those without one first; equal numbers go by role and text.  Rows without conv_id form one conversation.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(ordered, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("content")))
    return turns.groupBy("conv_id").agg(messages.alias("messages")).select(
        "conv_id", F.to_variant_object(F.struct("messages")).alias("record"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what is read back from the result, to compare copies of a corpus."""
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        format_chats(conversation_records(turns))
        .withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"), "fingerprint", "layout"))
