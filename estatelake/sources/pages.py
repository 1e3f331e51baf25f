"""Landed API response pages -> one row per ad.

A page body is ``{"ads": [ad, ...]}``; the array may be missing or empty.  The
elements are kept as JSON text, so they can be stored as raw documents as they
are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.codes import deal_of_request, kind_of_category

# Spark's JSON writer quotes NaN / infinities; put them back as the bare numbers
# the page carried.
_QUOTED_SPECIAL = r'(?<=[:\[,])"(NaN|Infinity|-Infinity)"(?=[,}\]])'
# Strings that spell such a number are marked while the page is parsed, by a character for private use.
_SPELLED_SPECIAL, _MARK = r'(?<!\\)"(NaN|Infinity|-Infinity)"', "\ue000"


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``ads`` array, with its 1-based position.

    Bodies without an ``ads`` array, or with an empty one, give no rows.
    """
    body = F.regexp_replace("body", _SPELLED_SPECIAL, f'"{_MARK}$1"')
    ads = F.from_json(body, "ads array<string>").getField("ads")
    exploded = pages.select("page_id", "request_type", "category", F.posexplode(ads).alias("pos", "ad"))
    return exploded.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "request_type",
        F.col("category").cast("int").alias("category"),
        F.regexp_replace(F.regexp_replace("ad", _QUOTED_SPECIAL, "$1"), f'"{_MARK}(NaN|Infinity|-Infinity)"', '"$1"').alias("ad"),
    )


def page_ads_with_feed(pages: DataFrame) -> DataFrame:
    """Exploded page ads with their feed: request 'u' is rent, else sell; kind by category."""
    return explode_pages(pages).select(
        deal_of_request(F.col("request_type")).alias("deal"),
        kind_of_category(F.col("category")).alias("kind"),
        "page_id",
        "position",
        "ad",
    )
