"""Secret scans through a trigram index.

What a rule's regular expression must contain is turned into a Boolean query over trigrams.  The index holds, for each
trigram of these queries, the documents it occurs in.  Only documents in all of a query's postings are searched with the
expression.  A rule that needs no certain trigram is searched for everywhere.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GAP = "\0"  # anything may stand here
MOST_FORMS = 200  # spelled-out forms of an expression; one with more of them counts as unknown text


@dataclass(frozen=True)
class Rule:
    """pattern needs no flags; a match counts only if its group has at least the given number of characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)
SPANS = "array<struct<kind: string, rank: int, start: int, end: int>>"


def _forms(parsed) -> set[str]:
    """What text matching a parsed expression looks like, in lower case, with a gap for every part that isn't fixed."""
    forms = {""}
    for operation, argument in parsed:
        match str(operation):
            case "LITERAL":
                options = {chr(argument).lower()}
            case "SUBPATTERN":
                options = _forms(argument[-1])
            case "BRANCH":
                options = set().union(*map(_forms, argument[1]))
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
                least, most, inner = argument
                options = {form + GAP * (most > 1) for form in _forms(inner)} if least else {""} | (_forms(inner) if most == 1 else {GAP})
            case "AT" | "ASSERT" | "ASSERT_NOT":
                options = {""}
            case _:
                options = {GAP}
        forms = {a + b for a, b in product(forms, options)} if len(forms) * len(options) <= MOST_FORMS else {GAP}
    return forms


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Sets of trigrams of which a matching text, in lower case, has at least one set in full; None if it may have none."""
    found = [{run[i : i + 3] for run in form.split(GAP) for i in range(len(run) - 2)} for form in _forms(re._parser.parse(pattern))]
    return sorted({frozenset(f) for f in found}, key=sorted) if all(found) else None


def trigram_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given lower-case trigrams, over whole texts."""
    text = F.lower("text")
    present = F.array_compact(F.array(*(F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams)))
    return documents.select("doc_id", F.explode(present).alias("trigram"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows (doc_id, kinds): the rules whose trigram query a document satisfies.  Only documents with any have a row."""
    terms = [(rule.kind, n, len(clause), trigram) for rule in rules for n, clause in enumerate(trigram_query(rule.pattern) or [])
             for trigram in sorted(clause)]
    queries = documents.sparkSession.createDataFrame(terms, "kind string, clause int, needed int, trigram string")
    postings = trigram_index(documents.where("doc_id IS NOT NULL"), sorted({t[-1] for t in terms})).distinct()
    return (
        postings.join(F.broadcast(queries), "trigram")  # a row for each trigram of the rules
        .groupBy("doc_id", "kind", "clause").agg(F.count("*").alias("found"), F.first("needed").alias("needed"))
        .where("found = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Places of the leftmost matches that don't overlap; those that are too short go after they were found."""
    search = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
    gaps, matches = F.regexp_extract_all(text, search, F.lit(1)), F.regexp_extract_all(text, search, F.lit(2))
    step = lambda done, pair: F.struct(
        (done["at"] + F.length(pair["gap"]) + F.length(pair["match"])).alias("at"),
        F.when(F.length(F.regexp_extract(pair["match"], rule.pattern, rule.group)) >= rule.least, F.concat(done["spans"], F.array(F.struct(
            F.lit(rule.kind).alias("kind"), F.lit(rank).alias("rank"), (done["at"] + F.length(pair["gap"])).alias("start"),
            (done["at"] + F.length(pair["gap"]) + F.length(pair["match"])).alias("end"))))).otherwise(done["spans"]).alias("spans"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    found = F.aggregate(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), none, step, lambda done: done["spans"])
    return F.when(F.rlike(text, F.lit(rule.pattern)), found).otherwise(F.array().cast(SPANS))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds secrets to the documents: all spans (kind, rank of the rule, start, end) by start, then rank, in code points.

    A null text has none.  Rows that share a doc_id share its candidates, which only adds searches; rows without one are
    searched for every rule.
    """
    clash = [name for name in ("kinds", "secrets") if name in documents.columns]
    documents = documents.drop(*clash)
    text, every = F.coalesce("text", F.lit("")), []
    for rank, rule in enumerate(rules):
        spans = find_spans(text, rule, rank)
        if trigram_query(rule.pattern) is not None:
            chosen = F.col("doc_id").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
            spans = F.when(chosen, spans).otherwise(F.array().cast(SPANS))
        every.append(spans)
    ordered = F.array_sort(F.concat(*every), lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"]))
    return documents.join(candidates(documents, rules), "doc_id", "left").withColumn("secrets", ordered).drop("kinds")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with a mark in place of each run of characters that spans cover; spans have to be ordered by start."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    step = lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] >= a["at"], F.concat(a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark)))
        .otherwise(a["done"]).alias("done"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.length(text)))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the number of secrets of the first three kinds, a digest of their places, and all places."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.filter("secrets", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
