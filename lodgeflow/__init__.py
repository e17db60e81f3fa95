"""lodgeflow: lodging and tourism data processing on Apache Spark.

Captured listing pages, API payloads, government statistics pages and
collection logs go in as tables; typed offers, leaderboards, trends,
review summaries and source-freshness views come out.  Every operator is a
function over DataFrames so that Catalyst plans the work and the same code
serves batch and Structured Streaming.
"""

__version__ = "0.1.0"
