"""storylens: story performance and purchase-attribution analytics on Spark.

The package turns a news site's nested web-analytics event export into
daily story reports, purchase paths, enriched paths and running totals,
plus audits and reader analytics over the same tables.  Everything is
expressed as DataFrame transformations on Spark built-ins; reads and
writes live at the edges (``sources``), the daily and backfill jobs in
``plans``, continuous variants in ``streaming``.
"""

__all__ = ["config", "schemas"]
