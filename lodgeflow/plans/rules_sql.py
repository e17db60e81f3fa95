"""The product's text rules written as DuckDB SQL, for reference SQL that restates queries.

White space is every Unicode space (as ``(?U)\\s`` in the operators), a word
character is what Java's Unicode ``\\w`` counts, and the gazetteer rules
(alias lookup, title case, longest whole-word alias) match
:mod:`lodgeflow.functions.places`.
"""

from __future__ import annotations

WHITE_SPACE = r"[\s\x{0B}\x{85}\p{Z}]"
JUNK_WORDS_SQL = "('', 'unknown', 'n/a', 'na', 'none', 'null', '-', '—', 'not available', 'unnamed')"


def trimmed_sql(col: str) -> str:
    """SQL for ``col`` with surrounding white space removed; NULL as ''."""
    return f"regexp_replace(coalesce({col}, ''), '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


# Characters that count as part of a word on either side of an alias.
WORD_CHAR = r"[\p{L}\p{Nl}\p{M}\p{Nd}\p{Pc}\x{200C}\x{200D}]"


def title_case_sql(text: str) -> str:
    """SQL upper-casing each letter that starts the text or follows a non-letter, lower-casing the rest."""
    low = f"lower({text})"
    return (f"array_to_string(list_transform(range(1, length({text}) + 1), lambda i: CASE WHEN i = 1 OR NOT "
            f"regexp_matches(substring({low}, i - 1, 1), '^\\p{{L}}$') THEN upper(substring({low}, i, 1)) "
            f"ELSE substring({low}, i, 1) END), '')")


def normalized_city_sql(col: str) -> str:
    """SQL for a city through the gazetteer: trimmed alias lookup, else title case; NULL stays NULL.

    ``col`` must be qualified with its table alias, since the gazetteer has a city column too.
    """
    trimmed = trimmed_sql(col)
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE coalesce((SELECT g.city FROM gazetteer g "
            f"WHERE g.alias = lower({trimmed})), {title_case_sql(trimmed)}) END")


def city_match_sql(text: str) -> str:
    """SQL for the city of the longest whole-word alias in ``text`` (NULL when none), override rows applied."""
    low = f"lower(coalesce({text}, ''))"
    outside = "[^" + WORD_CHAR[1:-1] + "]"

    def whole_word(word: str) -> str:
        return f"regexp_matches({low}, '(^|{outside})' || regexp_escape({word}) || '($|{outside})')"

    return (f"(SELECT CASE WHEN g.unless_word IS NOT NULL AND g.unless_pattern IS NOT NULL AND g.then_city IS NOT NULL "
            f"AND {whole_word('g.unless_word')} AND regexp_matches({low}, g.unless_pattern) THEN g.then_city "
            f"ELSE g.city END FROM gazetteer g WHERE {whole_word('g.alias')} "
            f"ORDER BY length(g.alias) DESC, g.city DESC LIMIT 1)")
