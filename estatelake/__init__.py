"""estatelake: Spark jobs for property-listing ads.

Raw JSON ads are landed per feed, cleaned into typed and deduplicated listing
rows, and loaded incrementally into a daily star-schema fact (ad count and mean
price, size and price per m2 by day, place, deal and property subtype).  Market
reports, data-quality checks, streaming ingest and a few learned models work on
the same tables.  Everything runs as DataFrame jobs so that it scales out with
the data.
"""

__all__ = ["specs"]
