"""Crawl planning jobs: requests become searches and a page manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import planning as P
from lodgeflow.plans.rules_sql import normalized_city_sql
from lodgeflow.session import new_work_dir
from lodgeflow.sources.offers_store import write_table
from lodgeflow.sources.tables import Tables


def run_expand_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.expand_searches(t.crawl_requests, t.source_registry, t.gazetteer)


def build_manifest(spark: SparkSession, tables: Tables, output: str) -> DataFrame:
    """Write the page manifest of every crawl request to ``output`` and return it."""
    searches = P.expand_searches(tables.crawl_requests, tables.source_registry, tables.gazetteer)
    manifest = P.crawl_manifest(searches, tables.source_registry, tables.site_city_ids)
    write_table(manifest, output)
    return spark.read.parquet(output)


def run_crawl_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_manifest(spark, Tables(spark, tables_dir), new_work_dir(spark, "manifest"))


# Reference SQL (DuckDB): one row per request, source, city, stay and page; one row per government request.
EXPAND_SEARCHES_SQL = f"""
WITH reg AS (SELECT source, kind FROM source_registry WHERE kind IN ('travel', 'government')),
rs AS (SELECT r.*, s.source AS src FROM crawl_requests r,
       LATERAL (SELECT DISTINCT x AS source FROM unnest(coalesce(r.sources, (SELECT list(source ORDER BY source) FROM reg))) t(x)
                WHERE x IN (SELECT source FROM reg)) s),
gov AS (SELECT request_id, src AS source, NULL::VARCHAR AS city, NULL::DATE AS checkin_date, NULL::DATE AS checkout_date,
               NULL::INTEGER AS page_no, year, month FROM rs WHERE src IN (SELECT source FROM reg WHERE kind = 'government')),
tr AS (SELECT * FROM rs WHERE src IN (SELECT source FROM reg WHERE kind = 'travel')),
cities AS (SELECT tr.request_id, tr.src, c.city FROM tr,
           LATERAL (SELECT DISTINCT g.city FROM gazetteer g WHERE tr.city IS NULL
                    UNION ALL SELECT {normalized_city_sql('tr.city')} WHERE tr.city IS NOT NULL) c),
stays AS (SELECT tr.request_id, tr.src, s.ci, s.n FROM tr,
          LATERAL (SELECT try_strptime(printf('%d-%d-%d', coalesce(tr.year, year(tr.requested_at)), tr.month, d), '%Y-%m-%d')::DATE AS ci, 1 AS n
                   FROM range(1, 8) t(d) WHERE tr.month IS NOT NULL
                   UNION ALL SELECT (tr.requested_at::DATE + 30), 2 WHERE tr.month IS NULL) s)
SELECT tr.request_id, tr.src AS source, c.city, s.ci AS checkin_date, s.ci + s.n AS checkout_date, p.page_no::INTEGER AS page_no, tr.year, tr.month
FROM tr JOIN cities c ON c.request_id = tr.request_id AND c.src = tr.src
        JOIN stays s ON s.request_id = tr.request_id AND s.src = tr.src,
     LATERAL (SELECT range AS page_no FROM range(0, tr.max_pages)) p
UNION ALL SELECT * FROM gov
"""


def _encoded_sql(value: str) -> str:
    return f"url_encode(coalesce(({value})::VARCHAR, ''))"


_PLACEHOLDERS = (
    ("city_id", _encoded_sql("coalesce(i.site_id, s.city)")), ("city_name", _encoded_sql("s.city")),
    ("checkin", _encoded_sql("s.checkin_date")), ("checkout", _encoded_sql("s.checkout_date")),
    ("nights", _encoded_sql("s.checkout_date - s.checkin_date")), ("offset", _encoded_sql("s.page_no * r.page_size")),
    ("page", _encoded_sql("s.page_no + 1")), ("year", _encoded_sql("s.year")), ("month", _encoded_sql("s.month")),
    ("query", "'tourism'"),
)

# The page manifest: each search row with its site id and the filled-in URL template.
CRAWL_MANIFEST_SQL = ("WITH s AS (" + EXPAND_SEARCHES_SQL + """),
ids AS (SELECT DISTINCT source, city_key, site_id FROM site_city_ids)
SELECT s.request_id, s.source, s.city, s.checkin_date, s.checkout_date, s.page_no, i.site_id, """
                      + "replace(" * len(_PLACEHOLDERS) + "r.url_template"
                      + "".join(f", '{{{name}}}', {value})" for name, value in _PLACEHOLDERS) + """ AS url
FROM s JOIN source_registry r USING (source) LEFT JOIN ids i ON i.source = s.source AND i.city_key = lower(s.city)
WHERE NOT (r.page_param = 'none' AND s.page_no IS NOT NULL AND s.page_no <> 0)
""")
