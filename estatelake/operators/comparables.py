"""Comparable earlier listings for each listing."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.temporal import DAY_MS
from estatelake.operators.common import latest_per_key

DAYS, NEAREST = 90, 5
# A task looks for the comparables of the listings of this many days of one ward.
SPAN_DAYS = 30
PLACE = ["deal", "kind", "ward"]


def comparable_listings(clean: DataFrame, days: int = DAYS, nearest: int = NEAREST) -> DataFrame:
    """Up to ``nearest`` other ads of the same deal, kind and ward, listed at most ``days`` days before each listing.

    They are ranked by difference in size to two decimals, then newest first, then by ``list_id``.  Rows with the same
    ``list_id`` in a feed are one listing, the newest; rows without a finite size and price above 0 are left out.
    """
    usable = [F.col(c).isNotNull() & (F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("size", "price_million_per_m2")]
    rows = clean.where(usable[0] & usable[1]).select(
        "deal", "kind", "list_id", F.col("list_time").cast("long").alias("list_time"), "size", "price_million_per_m2", "ad_id", "ward")
    listings = latest_per_key(rows, ["deal", "kind", "list_id"], ["list_time", "size", "price_million_per_m2", "ad_id", "ward"])
    # A listing goes to its own span of days and, as a comparable, to the later ones that its days reach.
    span = F.floor(F.col("list_time") / (SPAN_DAYS * DAY_MS))
    last = F.floor((F.col("list_time") + days * DAY_MS) / (SPAN_DAYS * DAY_MS))
    dealt = listings.select(
        *PLACE, F.explode(F.sequence(span, last)).alias("span"), span.alias("own"), "list_time", "list_id", "size",
        "price_million_per_m2", "ad_id")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*[c.to_pylist() for c in batch.columns]) for batch in batches)
        found = ((deal, kind, listing, rank, *other) for (deal, kind, _, span), group in groupby(rows, itemgetter(0, 1, 2, 3))
                 for listing, others in _nearest([r[4:] for r in group], span, days * DAY_MS, nearest)
                 for rank, other in enumerate(others, 1))
        while part := list(islice(found, 4096)):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part), (
                pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64()))],
                ["deal", "kind", "list_id", "rank", "comparable_list_id", "comparable_size", "comparable_price_per_m2"])

    # Spans of a ward go to different tasks, and each arrives there in the order of time.
    return dealt.repartition(*PLACE, "span").sortWithinPartitions(*PLACE, "span", "list_time", F.desc("list_id")).mapInArrow(
        search, "deal string, kind string, list_id long, rank int, comparable_list_id long, comparable_size double, "
                "comparable_price_per_m2 double")


def _nearest(rows: list[tuple], span: int, reach: int, nearest: int) -> Iterator[tuple[int, list[tuple]]]:
    """Goes through listings (own span, time, id, size, price, ad) by time, with those in reach held by size.

    Yields each listing whose own span is ``span``, with its comparables.
    """
    sizes: list[float] = []
    held: dict[float, deque] = {}
    first = entered = 0
    for own, time, listing, size, _, ad in rows:
        while rows[entered][1] < time:
            _, then, other, s, price, other_ad = rows[entered]
            if s not in held:
                insort(sizes, s)
                held[s] = deque()
            held[s].append((then, other, price, other_ad))
            entered += 1
        while first < entered and rows[first][1] < time - reach:
            s = rows[first][3]
            held[s].popleft()
            if not held[s]:
                del held[s]
                sizes.pop(bisect_left(sizes, s))
            first += 1
        if own == span:
            yield listing, _around(sizes, held, size, ad, nearest)


def _around(sizes: list[float], held: dict[float, deque], size: float, ad: int, nearest: int) -> list[tuple]:
    """The best ``nearest`` held listings of other ads, from the sizes around ``size`` outwards."""
    above = bisect_left(sizes, size)
    below, found, worst = above - 1, [], None
    while below >= 0 or above < len(sizes):
        up = round(sizes[above] - size, 2) if above < len(sizes) else float("inf")
        down = round(size - sizes[below], 2) if below >= 0 else float("inf")
        if len(found) >= nearest and min(up, down) > worst:
            break
        at, above, below = (above, above + 1, below) if up <= down else (below, above, below - 1)
        newest = ((min(up, down), -time, other, sizes[at], price) for time, other, price, other_ad in reversed(held[sizes[at]])
                  if other_ad != ad)
        found = sorted([*found, *islice(newest, nearest)])[:nearest]
        worst = found[-1][0] if found else None
    return [f[2:] for f in found]


# Reference SQL (DuckDB dialect).
COMPARABLE_LISTINGS_SQL = """
WITH l AS (
  SELECT deal, kind, list_id, unnest(newest) FROM (
    SELECT deal, kind, list_id, max({'t': list_time, 'size': size, 'price': price_million_per_m2, 'ad': ad_id, 'ward': ward}) AS newest
    FROM clean_listings WHERE size > 0 AND price_million_per_m2 > 0 AND isfinite(size) AND isfinite(price_million_per_m2)
    GROUP BY ALL)),
r AS (
  SELECT a.deal, a.kind, a.list_id, b.list_id AS other, b.size, b.price, row_number() OVER (
           PARTITION BY a.deal, a.kind, a.list_id ORDER BY round(abs(a.size - b.size), 2), b.t DESC, b.list_id) AS rank
  FROM l a JOIN l b ON a.deal = b.deal AND a.kind = b.kind AND a.ward = b.ward AND a.ad <> b.ad
    AND b.t < a.t AND b.t >= a.t - 7776000000)
SELECT deal, kind, list_id, rank, other, size, price FROM r WHERE rank <= 5
"""
