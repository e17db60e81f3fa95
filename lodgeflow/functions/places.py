"""City names: gazetteer lookups, title-casing and whole-word alias matching.

The gazetteer is a dimension ``(alias, city, unless_word, unless_pattern,
then_city)``.  A small one is read once (size-checked) and turned into
literal expressions, so every lookup runs inside the same projection as the
rest of a query, with no join or exchange.  A large one stays a table: rows
are joined to the aliases that their texts name, and each row then looks
places up among its own few (:func:`with_places`).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.common import MAX_DIMENSION_ROWS, DimensionTooLarge, computed_once, dimension_rows
from lodgeflow.session import new_work_dir

GAZETTEER_COLUMNS = ("alias", "city", "unless_word", "unless_pattern", "then_city")


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def title_case(col: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the rest."""

    def titled(chars: Column) -> Column:
        def prev_is_letter(i: Column) -> Column:
            # element_at is 1-based, so index i of a 0-based walk is the previous character
            return F.element_at(chars, i).rlike(r"^\p{L}$")

        return F.transform(
            chars,
            lambda c, i: F.when(i == 0, F.upper(c)).when(~prev_is_letter(i), F.upper(c)).otherwise(c),
        )

    chars = F.split(F.lower(col), "", -1)
    return F.when(col.isNull(), F.lit(None)).when(col == "", F.lit("")).otherwise(F.array_join(computed_once(chars, titled), ""))


def trie_pattern(words) -> str:
    """A regex matching any of ``words``, factored as a character trie.

    At each position the engine follows one branch per character instead
    of trying every word, and optional longer continuations are tried
    first, so the longest word starting there that fits the context wins.
    """
    trie: dict = {}
    for word in words:
        node = trie
        for ch in word:
            node = node.setdefault(ch, {})
        node[""] = {}

    def emit(node: dict) -> str:
        branches = [re.escape(ch) + emit(child) for ch, child in sorted(node.items()) if ch != ""]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        return "(?:" + body + ")?" if "" in node else body

    return emit(trie)


def url_text(url: Column) -> Column:
    """A link as text: lower-cased, with everything outside [a-z0-9/] as spaces."""
    return F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"[^a-z0-9/]", " ")


class Places:
    """Lookups of city names; subclasses tell where an alias and the places named in a text are looked up."""

    def canonical(self, key: Column) -> Column:
        """Canonical city of an already trimmed, lower-cased alias, or NULL."""
        raise NotImplementedError

    def match_text(self, text: Column) -> Column:
        """City of the longest whole-word alias in ``text``; ties go to the last city name.  No match gives ''."""
        raise NotImplementedError

    def normalize(self, col: Column) -> Column:
        """Trimmed, case-blind alias lookup; an unknown name is title-cased; blank gives ''."""
        stripped = strip_ws(col)
        return F.when(col.isNull(), F.lit(None)).otherwise(
            F.coalesce(self.canonical(F.lower(stripped)), title_case(stripped))
        )

    def match_url(self, url: Column) -> Column:
        """Text mode on :func:`url_text`."""
        return self.match_text(url_text(url))

    def match_location(self, text: Column, search_city: Column) -> Column:
        """Location mode: blank text falls back to the searched city, normalised."""
        blank = text.isNull() | (strip_ws(text) == "")
        return F.when(blank, F.coalesce(self.normalize(search_city), F.lit(""))).otherwise(self.match_text(text))


class Gazetteer(Places):
    """Literal lookups built from the gazetteer dimension."""

    def __init__(self, gazetteer: DataFrame):
        rows = dimension_rows(gazetteer, *GAZETTEER_COLUMNS)
        self.rows = [r for r in rows if r["alias"] is not None and r["city"] is not None]
        self.alias_to_city = {r["alias"]: r["city"] for r in self.rows}
        self._map = F.create_map(*[x for a, c in sorted(self.alias_to_city.items()) for x in (F.lit(a), F.lit(c))])

    # -- lookups -----------------------------------------------------------------
    def canonical(self, key: Column) -> Column:
        """Canonical city of an already trimmed, lower-cased alias, or NULL."""
        return F.try_element_at(self._map, key)

    def canonical_of_param(self, city: str) -> str | None:
        return self.alias_to_city.get(city.strip().lower())

    def variants(self, city: str) -> list[str]:
        """Lower-cased names that denote ``city``: its canonical name and every alias of it."""
        canon = self.canonical_of_param(city)
        if canon is None:
            return [city.lower()]
        names = {canon.lower()} | {a for a, c in self.alias_to_city.items() if c == canon}
        return sorted(names)

    # -- whole-word matching -------------------------------------------------------
    def match_text(self, text: Column) -> Column:
        """City of the longest whole-word alias in ``text``; ties go to the last city name.

        Every alias is found, overlapping ones included, through one lookahead
        alternation (longest alias first).  The winner's override rule, when
        the gazetteer gives one, is applied afterwards.  No match gives ''.
        """
        if not self.rows:
            return F.when(text.isNull(), F.lit("")).otherwise(F.lit(""))
        pattern = r"(?U)(?=\b(" + trie_pattern(self.alias_to_city) + r")\b)"
        lowered = F.lower(F.coalesce(text, F.lit("")))
        found = F.regexp_extract_all(lowered, F.lit(pattern), 1)
        ranked = F.transform(
            found,
            lambda a: F.struct(F.length(a).alias("n"), self.canonical(a).alias("city"), a.alias("alias")),
        )

        def city_of(best: Column) -> Column:
            city = F.coalesce(best.getField("city"), F.lit(""))
            for r in self.rows:
                if r["unless_word"] and r["unless_pattern"] and r["then_city"]:
                    word = r"(?U)\b" + re.escape(r["unless_word"].lower()) + r"\b"
                    cond = (
                        (best.getField("alias") == F.lit(r["alias"]))
                        & lowered.rlike(word)
                        & lowered.rlike("(?U)" + r["unless_pattern"])
                    )
                    city = F.when(cond, F.lit(r["then_city"])).otherwise(city)
            return city

        return computed_once(F.array_max(ranked), city_of)


def word_runs(text: Column, longest: int) -> Column:
    """All pieces of a text from one word boundary to a later one, of at most ``longest`` steps, lower-cased."""
    steps = F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\b")
    return F.array_distinct(F.flatten(F.transform(steps, lambda _, i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), F.size(steps) - i)), lambda n: F.array_join(F.slice(steps, i + 1, n), "")))))


class NamedPlaces(Places):
    """Lookups among the aliases that :func:`with_places` has put beside each row."""

    def __init__(self, column: str, longest: int):
        self.places, self.longest = F.col(column), longest

    def canonical(self, key: Column) -> Column:
        return F.try_element_at(self.places, key).getField("city")

    def match_text(self, text: Column) -> Column:
        lowered = F.lower(F.coalesce(text, F.lit("")))
        found = F.filter(word_runs(text, self.longest), lambda run: F.array_contains(F.map_keys(self.places), run))
        best = F.array_max(F.transform(found, lambda a: F.struct(F.length(a).alias("n"), self.canonical(a).alias("city"), a.alias("alias"))))
        place = F.try_element_at(self.places, best.getField("alias"))
        unless = F.concat(F.lit(r"(?U)\b\Q"), F.lower(place.getField("unless_word")), F.lit(r"\E\b"))
        instead = F.rlike(lowered, unless) & F.rlike(lowered, F.concat(F.lit("(?U)"), place.getField("unless_pattern")))
        city = F.when(instead, F.coalesce(place.getField("then_city"), best.getField("city"))).otherwise(best.getField("city"))
        return F.when(F.size(self.places) > 0, F.coalesce(city, F.lit(""))).otherwise(F.lit(""))


def is_large(gazetteer: DataFrame, max_rows: int = MAX_DIMENSION_ROWS) -> bool:
    """Whether a gazetteer has too many rows for literal lookups; the rows of a small one are kept for these."""
    try:
        return len(dimension_rows(gazetteer, *GAZETTEER_COLUMNS)) > max_rows
    except DimensionTooLarge:
        return True


def with_places(rows: DataFrame, gazetteer: DataFrame, keys: tuple[str, ...], texts: list[Column], names: list[Column] = (),
                max_rows: int = MAX_DIMENSION_ROWS) -> tuple[DataFrame, Places]:
    """Rows ready for place lookups in ``texts`` and for normalising ``names``, and the lookups themselves.

    Rows and a small gazetteer are left as they are.  With a large one, the
    word runs of each row's texts are joined to the aliases and those found
    are added as the column ``_places``; ``keys`` identify a row.  The rows are
    written first, as they are read twice and may come from a costly parse.
    """
    if not is_large(gazetteer, max_rows):
        return rows, Gazetteer(gazetteer)
    path = new_work_dir(rows.sparkSession, "named-places")
    rows.write.parquet(path)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    known = gazetteer.filter(F.col("alias").isNotNull() & F.col("city").isNotNull())
    longest = known.agg(F.max(F.size(F.split("alias", r"(?U)\b")))).first()[0]
    runs = F.concat(*[word_runs(text, longest) for text in texts], F.array(*[F.lower(strip_ws(name)) for name in names]).cast("array<string>"))
    place = F.struct("city", "unless_word", "unless_pattern", "then_city")
    named = (rows.select(*keys, F.explode(F.array_distinct(runs)).alias("alias")).filter(F.col("alias") != "")
             .join(known.groupBy("alias").agg(F.max(place).alias("place")), "alias")
             .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("alias", "place"))).alias("_places")))
    none = F.create_map().cast(named.schema["_places"].dataType)
    return rows.join(named, list(keys), "left").withColumn("_places", F.coalesce("_places", none)), NamedPlaces("_places", longest)


def with_canonical_city(rows: DataFrame, gazetteer: DataFrame, column: str = "city", max_rows: int = MAX_DIMENSION_ROWS) -> DataFrame:
    """Rows with the names in ``column`` normalised as by :meth:`Places.normalize`; a large gazetteer is joined by alias."""
    name = F.col(column)
    if not is_large(gazetteer, max_rows):
        return rows.withColumn(column, Gazetteer(gazetteer).normalize(name))
    known = gazetteer.groupBy(F.col("alias").alias("_alias")).agg(F.max("city").alias("_canonical"))
    found = rows.join(known, F.lower(strip_ws(name)) == F.col("_alias"), "left")
    return found.withColumn(column, F.when(name.isNotNull(), F.coalesce("_canonical", title_case(strip_ws(name))))).drop("_alias", "_canonical")


def names_of_city(gazetteer: DataFrame, city: str) -> DataFrame:
    """Lower-cased names (``name``) that denote a city: as given if it is unknown, else the canonical name and every alias."""
    given = gazetteer.sparkSession.createDataFrame([(city.strip().lower(), city.lower())], "alias string, name string")
    canonical = given.join(gazetteer.select("alias", "city"), "alias", "left")
    aliases = gazetteer.join(canonical.select("city"), "city", "left_semi").select(F.col("alias").alias("name"))
    return canonical.select(F.coalesce(F.lower("city"), "name").alias("name")).union(aliases).distinct()
