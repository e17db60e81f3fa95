"""Column-cleaning expressions for captured text: names, prices, scores, numbers, dates, links.

Every function maps Columns to a Column of native Spark expressions, so
they run inside whole-stage code generation with no Python.  Unreadable
values fall back to the documented default (0, '' or NULL) through
``try_*`` functions rather than failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.functions.places import strip_ws

# Characters kept by clean_text besides word characters and white space.
_DISALLOWED = r"(?U)[^\w\s\-.,()'/&\x{0080}-\x{FFFF}]"


def clean_text(col: Column) -> Column:
    """Strip tags, collapse white space, drop disallowed symbols, trim; NULL gives ''.

    A removed symbol can leave two spaces behind (the collapse comes first).
    """
    s = F.coalesce(col, F.lit(""))
    s = F.regexp_replace(s, r"<[^>]+>", "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    s = F.regexp_replace(s, _DISALLOWED, "")
    return strip_ws(s)


# Currency markers of price text, tried in this order; the first one present wins.
PRICE_MARKERS = (
    (r"US\$", "USD"),
    (r"\$", "USD"),
    (r"Rs\.?", "LKR"),
    (r"LKR", "LKR"),
    (r"EUR", "EUR"),
    (r"€", "EUR"),
    (r"GBP", "GBP"),
    (r"£", "GBP"),
)


def parse_price(col: Column) -> tuple[Column, Column]:
    """``(nightly_rate, currency)`` from price text.

    The first marker present (case-blind) names the currency; its first
    occurrence and the white space after it are removed; the first run of
    digits, commas and dots, without commas, is the rate (0.0 when it does
    not read).  No marker means USD; NULL or '' gives (0.0, USD).
    """
    text = F.coalesce(col, F.lit(""))
    currency = F.lit("USD")
    stripped = text
    for pattern, code in reversed(PRICE_MARKERS):
        present = text.rlike(f"(?i){pattern}")
        currency = F.when(present, F.lit(code)).otherwise(currency)
        removed = F.regexp_replace(text, f"(?is)^(.*?){pattern}(?U)\\s*", "$1")
        stripped = F.when(present, removed).otherwise(stripped)
    number = F.regexp_extract(stripped, r"[\d,.]+", 0)
    rate = F.coalesce(F.replace(number, F.lit(","), F.lit("")).try_cast("double"), F.lit(0.0))
    return rate, currency


def _first_score_number(text: Column) -> Column:
    n = F.regexp_extract(text, r"\d+[.,]?\d*", 0)
    return F.replace(n, F.lit(","), F.lit(".")).try_cast("double")


def listing_score(col: Column) -> Column:
    """Listing score text on a clamped 0-10 scale.

    ``/5`` doubles, ``%`` divides by 10, ``/10`` or a value up to 10 is
    kept, anything else is divided by 10; no number gives 0.
    """
    text = F.coalesce(col, F.lit(""))
    n = _first_score_number(text)
    raw = (
        F.when(n.isNull(), F.lit(0.0))
        .when(F.contains(text, F.lit("/5")), n * 2)
        .when(F.contains(text, F.lit("%")), n / 10)
        .when(F.contains(text, F.lit("/10")) | (n <= 10), n)
        .otherwise(n / 10)
    )
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(10.0))


def review_score(col: Column) -> Column:
    """Review score text: ``/5`` doubles, ``/10`` or up to 10 is kept, ``%`` divides by 10, else 10."""
    text = F.coalesce(col, F.lit(""))
    n = _first_score_number(text)
    return (
        F.when(n.isNull(), F.lit(0.0))
        .when(F.contains(text, F.lit("/5")), n * 2)
        .when(F.contains(text, F.lit("/10")) | (n <= 10), n)
        .when(F.contains(text, F.lit("%")), n / 10)
        .otherwise(F.lit(10.0))
    )


def digits_number(col: Column) -> Column:
    """All digits of the text joined, as a 64-bit integer; 0 when none or too large."""
    digits = F.regexp_replace(F.coalesce(col, F.lit("")), r"[^0-9]", "")
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def decimal_number(col: Column) -> Column:
    """All digits and dots of the text joined, as a double; 0.0 when it does not read."""
    kept = F.regexp_replace(F.coalesce(col, F.lit("")), r"[^0-9.]", "")
    value = F.when(kept.rlike(r"^(\d+\.?\d*|\.\d+)$"), kept.try_cast("double"))
    finite = value.isNotNull() & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite, value).otherwise(F.lit(0.0))


def integer_number(col: Column) -> Column:
    """The decimal reading truncated toward zero; 0 when it does not fit in 64 bits."""
    d = decimal_number(col)
    fits = F.abs(d) < F.lit(9.223372036854775807e18)
    return F.when(fits, d.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


# Date forms of review text, tried in order; day-first wins over month-first.
REVIEW_DATE_FORMATS = ("MMMM d, yyyy", "d MMMM yyyy", "yyyy-M-d", "d/M/yyyy", "M/d/yyyy", "MMM d, yyyy",
                       "d MMM yyyy")
REVIEW_DATE_LABEL = r"(?i)^(reviewed|date|posted|submitted):\s*"


def review_date(col: Column, as_of: Column) -> Column:
    """Date of review text: fixed forms first, then 'today' / 'yesterday' against ``as_of``."""
    text = F.regexp_replace(strip_ws(F.coalesce(col, F.lit(""))), REVIEW_DATE_LABEL, "")
    parsed = F.coalesce(*[F.try_to_date(text, fmt) for fmt in REVIEW_DATE_FORMATS])
    lowered = F.lower(text)
    return (
        F.when(parsed.isNotNull(), parsed)
        .when(F.contains(lowered, F.lit("today")), as_of)
        .when(F.contains(lowered, F.lit("yesterday")), F.date_sub(as_of, 1))
    )


_PAIR = r"(-?\d+\.?\d*),(-?\d+\.?\d*)"


def coordinates(col: Column) -> tuple[Column, Column]:
    """``(latitude, longitude)``: the first pair after '@', else after 'q=', else after 'll='."""
    url = F.coalesce(col, F.lit(""))
    lat: Column = F.lit(None).cast("double")
    lng: Column = F.lit(None).cast("double")
    for marker in ("ll=", "q=", "@"):
        pattern = marker + _PAIR
        hit = url.rlike(pattern)
        lat = F.when(hit, F.regexp_extract(url, pattern, 1).try_cast("double")).otherwise(lat)
        lng = F.when(hit, F.regexp_extract(url, pattern, 2).try_cast("double")).otherwise(lng)
    return lat, lng


def absolutize(link: Column, base_url: Column) -> Column:
    """A non-empty link not starting with 'http' gets ``base_url`` prefixed; NULL gives ''."""
    url = F.coalesce(link, F.lit(""))
    relative = (url != F.lit("")) & ~url.startswith("http") & base_url.isNotNull()
    return F.when(relative, F.concat(base_url, url)).otherwise(url)
