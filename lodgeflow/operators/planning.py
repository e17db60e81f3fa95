"""Crawl planning: requests become searches, searches become a page manifest.

The expansion is pure projection (``explode`` of literal and generated
arrays), so it runs where the request rows are, with no exchange.  The
registry, gazetteer and site-id maps are small dimensions turned into
literal maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.common import dimension_rows
from lodgeflow.functions.places import Gazetteer, with_canonical_city
from lodgeflow.operators.extract import is_usable, stops_after
from lodgeflow.operators.quality import Registry

CRAWLED_KINDS = ("travel", "government")
DEFAULT_LEAD_DAYS = 30
DEFAULT_NIGHTS = 2
MONTH_STAY_DAYS = 7
CATALOGUE_QUERY = "tourism"


def _safe_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when the parts do not form one."""
    return F.try_to_date(F.format_string("%d-%d-%d", year, month, day), "y-M-d")


def expand_searches(requests: DataFrame, registry: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One row per (request, source, city, stay, page) to fetch.

    A month means one-night stays checking in on days 1-7; no month means
    one stay 30 days after the request for 2 nights.  Government sources get
    one row per request with no city, stay or page.
    """
    reg = Registry(registry)
    gaz = Gazetteer(gazetteer)
    crawled = reg.sources(*CRAWLED_KINDS)
    all_cities = sorted(set(gaz.alias_to_city.values()))
    c = F.col
    sources = F.coalesce(c("sources"), F.array(*[F.lit(s) for s in crawled]))
    per_source = requests.select(
        "request_id", "city", "year", "month", "max_pages", "requested_at",
        F.explode(F.array_distinct(F.filter(sources, lambda s: s.isin(*crawled)))).alias("source"),
    ) if crawled else requests.select("request_id").limit(0)
    kind = reg.kind_of(c("source"))

    gov = per_source.filter(kind == "government").select(
        "request_id", "source", F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("date").alias("checkin_date"), F.lit(None).cast("date").alias("checkout_date"),
        F.lit(None).cast("int").alias("page_no"), "year", "month",
    )

    year = F.coalesce(c("year"), F.year("requested_at"))
    month_days = F.transform(
        F.sequence(F.lit(1), F.lit(MONTH_STAY_DAYS)),
        lambda d: F.struct(_safe_date(year, c("month"), d).alias("ci"), F.lit(1).alias("n")),
    )
    default_stay = F.array(F.struct(
        F.date_add(F.to_date("requested_at"), DEFAULT_LEAD_DAYS).alias("ci"), F.lit(DEFAULT_NIGHTS).alias("n")))
    stays = F.when(c("month").isNotNull(), month_days).otherwise(default_stay)
    cities = F.when(c("city").isNull(), F.array(*[F.lit(x) for x in all_cities])).otherwise(
        F.array(gaz.normalize(c("city"))))
    travel = (
        per_source.filter((kind == "travel") & (c("max_pages") >= 1))
        .withColumn("city", F.explode(cities))
        .withColumn("stay", F.explode(stays))
        .withColumn("page_no", F.explode(F.sequence(F.lit(0), c("max_pages") - 1)))
        .select(
            "request_id", "source", "city",
            c("stay.ci").alias("checkin_date"),
            F.date_add(c("stay.ci"), c("stay.n")).alias("checkout_date"),
            c("page_no").cast("int").alias("page_no"), "year", "month",
        )
    )
    return travel.unionByName(gov)


def _encode(col: Column) -> Column:
    """Percent-encode once, keeping letters, digits, '-', '.', '_' and '~'; space as %20."""
    enc = F.url_encode(F.coalesce(col.cast("string"), F.lit("")))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def crawl_manifest(searches: DataFrame, registry: DataFrame, site_city_ids: DataFrame) -> DataFrame:
    """Attach each site's city id and the page URL to every search row."""
    reg = Registry(registry)
    c = F.col
    # rows equal in (source, city_key) are copies, so the first of each key is kept
    ids = list({(r["source"], r["city_key"]): r for r in reversed(
        dimension_rows(site_city_ids, "source", "city_key", "site_id"))}.values())
    id_map = F.create_map(*[x for r in ids for x in (F.lit(f"{r['source']}\u0001{r['city_key']}"), F.lit(r["site_id"]))]) \
        if ids else None
    tmpl_map = F.create_map(*[x for r in reg.rows for x in (F.lit(r["source"]), F.lit(r["url_template"]))])
    size_map = F.create_map(*[x for r in reg.rows for x in (F.lit(r["source"]), F.lit(r["page_size"]))])
    param_map = F.create_map(*[x for r in reg.rows for x in (F.lit(r["source"]), F.lit(r["page_param"]))])

    page_param = F.try_element_at(param_map, c("source"))
    rows = searches.filter(~((page_param == "none") & c("page_no").isNotNull() & (c("page_no") != 0)))
    site_id = (F.try_element_at(id_map, F.concat_ws("\u0001", c("source"), F.lower(c("city"))))
               if id_map is not None else F.lit(None).cast("string"))
    nights = F.datediff(c("checkout_date"), c("checkin_date"))
    values = {
        "{city_id}": F.coalesce(site_id, c("city")),
        "{city_name}": c("city"),
        "{checkin}": c("checkin_date"),
        "{checkout}": c("checkout_date"),
        "{nights}": nights,
        "{offset}": c("page_no") * F.try_element_at(size_map, c("source")),
        "{page}": c("page_no") + 1,
        "{year}": c("year"),
        "{month}": c("month"),
        "{query}": F.lit(CATALOGUE_QUERY),
    }
    url = F.try_element_at(tmpl_map, c("source"))
    for placeholder, value in values.items():
        url = F.replace(url, F.lit(placeholder), _encode(value))
    return rows.select("request_id", "source", "city", "checkin_date", "checkout_date", "page_no",
                       site_id.alias("site_id"), url.alias("url"))


def crawl_gaps(manifest: DataFrame, captures: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Planned search pages without a usable capture that no captured last page makes needless.

    ``captures`` is a pagination scan of all search captures.  They are
    folded to one row per page before they meet the plan.
    """
    c, search = F.col, ["source", "city", "checkin_date", "checkout_date"]
    planned = manifest.groupBy(*search, "page_no").agg(
        F.countDistinct("request_id").alias("requests"), F.min(F.struct("request_id", "url"))["url"].alias("url"))
    captured = with_canonical_city(captures.withColumn("city", c("search_city")), gazetteer).groupBy(*search, "page_no").agg(
        F.count("*").alias("captures"), F.max(is_usable()).alias("usable"), F.max(is_usable() & stops_after()).alias("final"))
    last = captured.where("final").groupBy(*search).agg(F.min("page_no").alias("last_page"))
    return planned.join(captured, [*search, "page_no"], "left").join(last, search, "left").where(
        ~F.coalesce("usable", F.lit(False)) & (c("last_page").isNull() | (c("last_page") >= c("page_no")))).select(
        *search, "page_no", "requests", F.coalesce("captures", F.lit(0).cast("long")).alias("failed_captures"), "url")
