"""Account behaviour: posting sessions, shared descriptions and near-duplicate ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.text import collapse_spaces, nfc, words
from estatelake.operators.components import connected_groups
from estatelake.operators.ordered import previous_in_order
from estatelake.session import shared_dir
from estatelake.sources.documents import conform_documents

DAY_MS = 86_400_000


def posting_sessions(raw: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Per account, postings grouped into sessions split by gaps longer than ``gap_minutes``.

    Copies of a posting count once per (account_id, list_id).  The previous
    posting is found per (account, day); each posting's session start is the
    latest start at or before it, carried across days on a per-(account, day)
    table, so an account with a huge share of postings is still spread over
    many tasks.
    """
    gap = int(gap_minutes * 60_000)
    docs = conform_documents(raw.select("doc"), [("account_id", "long"), ("list_id", "long"), ("list_time", "long")],
                             keep=(), with_bad_number=False)
    posts = docs.where(F.col("account_id").isNotNull() & F.col("list_id").isNotNull() & F.col("list_time").isNotNull())
    posts = posts.groupBy("account_id", "list_id").agg(F.min("list_time").alias("list_time"))
    linked = previous_in_order(posts, ["account_id"], "list_time", ["list_id"], [])
    starts = linked.withColumn(
        "_start", F.when(F.col("prev_list_time").isNull() | (F.col("list_time") - F.col("prev_list_time") > gap),
                         F.col("list_time")))
    starts = starts.withColumn("_day", F.floor(F.col("list_time") / DAY_MS).cast("long"))
    w_day = Window.partitionBy("account_id", "_day").orderBy("list_time", "list_id").rowsBetween(
        Window.unboundedPreceding, 0)
    starts = starts.withColumn("_in_day", F.max("_start").over(w_day))
    day_max = starts.groupBy("account_id", "_day").agg(F.max("_start").alias("_dmax"))
    carry = day_max.select("account_id", "_day", F.max("_dmax").over(
        Window.partitionBy("account_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    tagged = starts.join(carry, ["account_id", "_day"]).withColumn(
        "session_start", F.coalesce("_in_day", "_carry"))
    return tagged.groupBy("account_id", "session_start").agg(
        F.max("list_time").alias("session_end"), F.count(F.lit(1)).alias("postings"))


def _normalized_bodies(clean: DataFrame, min_chars: int) -> DataFrame:
    body = collapse_spaces(nfc(F.lower(F.col("body"))))
    return clean.select("account_id", body.alias("text")).where(F.length("text") >= min_chars)


def shared_text_groups(clean: DataFrame, min_chars: int = 50) -> DataFrame:
    """Accounts linked by posting the same normalised description, as connected groups of two or more.

    Each text links its accounts to the least of them, so a text that many accounts post gives one link for each.
    """
    shared_dir(clean.sparkSession)
    posted = _normalized_bodies(clean, min_chars).where("account_id IS NOT NULL").select(
        "account_id", F.sha2("text", 256).alias("text_id")).distinct().checkpoint()
    least = posted.groupBy("text_id").agg(F.min("account_id").alias("b"))
    groups = connected_groups(posted.join(least, "text_id").select(F.col("account_id").alias("a"), "b"))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group").select(F.col("node").alias("account_id"), F.col("group").alias("group_id"), "group_size")


def with_shingle_hashes(df: DataFrame, text: str, out: str = "sh", size: int = 5) -> DataFrame:
    """Adds the sorted distinct hashes of a text's ``size``-word shingles (NULL under ``size`` words).

    The words are a column of their own, read by every shifted slice, and the
    shingles come from zipping ``size`` shifted slices, so a row costs work
    linear in its length.
    """
    toks = df.withColumn("_toks", words(F.col(text))).withColumn("_n", F.size("_toks"))
    count = F.greatest(F.col("_n") - size + 1, F.lit(1))
    shifted = [F.slice("_toks", j + 1, count).alias(f"w{j}") for j in range(size)]
    shingles = F.transform(F.arrays_zip(*shifted),
                           lambda s: F.xxhash64(F.concat_ws(" ", *[s[f"w{j}"] for j in range(size)])))
    return toks.withColumn(out, F.when(F.col("_n") >= size, F.array_sort(F.array_distinct(shingles)))).drop("_toks", "_n")


def near_duplicate_pairs(clean: DataFrame, threshold: float = 0.8, bands: int = 24, rows_per_band: int = 5,
                         shingle_size: int = 5) -> DataFrame:
    """Pairs of listings by different accounts whose bodies have shingle Jaccard >= ``threshold``.

    Identical shingle sets are collapsed to one text first.  MinHash signatures
    (bands x rows) of the texts are banded; texts sharing a band bucket become
    candidates, which are then verified with the exact Jaccard index.  At 0.8
    similarity a true pair is missed with probability below 1e-4.
    """
    # Text work is CPU-bound: spread it over the configured shuffle partitions by list_id.
    parts = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listings = clean.select("list_id", "account_id", "body").repartition(parts, "list_id").dropDuplicates(["list_id"])
    listings = with_shingle_hashes(listings, "body", "sh", shingle_size).select("list_id", "account_id", "sh").where(
        F.col("sh").isNotNull())
    listings = listings.withColumn("text_id", F.xxhash64(F.col("sh")))
    # Shingle sets feed several joins below: write them once to the shared
    # checkpoint folder instead of recomputing them from the text each time.
    shared_dir(clean.sparkSession)
    listings = listings.checkpoint(eager=True)
    texts = listings.groupBy("text_id").agg(F.first("sh").alias("sh")).checkpoint(eager=True)
    # MinHash with k universal hash functions (a*x + b) mod p over one 64-bit hash per
    # shingle: one explode, then k min() aggregates evaluated in generated code.
    k = bands * rows_per_band
    prime = (1 << 31) - 1
    coeff = [((1_000_003 * (i + 1)) % prime or 1, (7_919 * (i + 13)) % prime) for i in range(k)]
    shingle_rows = texts.select("text_id", F.explode("sh").alias("h")).select(
        "text_id", F.pmod(F.col("h"), F.lit(prime)).alias("x"))
    minima = shingle_rows.groupBy("text_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.min(F.pmod(F.col("x") * a + b, F.lit(prime))).alias(f"m{i}") for i, (a, b) in enumerate(coeff)])
    band_keys = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"m{b * rows_per_band + j}") for j in range(rows_per_band)])
                          for b in range(bands)])
    banded = minima.select("text_id", "n", F.posexplode(band_keys).alias("band", "bucket"))
    a = banded.alias("a")
    b = banded.alias("b")
    # Jaccard >= t needs the smaller set to hold at least t of the larger one, so
    # bucket mates of very different lengths are dropped inside the join, before
    # any shingle set is fetched for the exact check.
    cand = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                  & (F.col("a.text_id") < F.col("b.text_id"))
                  & (F.least("a.n", "b.n") >= F.lit(threshold) * F.greatest("a.n", "b.n"))).select(
        F.col("a.text_id").alias("ta"), F.col("b.text_id").alias("tb")).distinct()
    sa = texts.select(F.col("text_id").alias("ta"), F.col("sh").alias("sa"))
    sb = texts.select(F.col("text_id").alias("tb"), F.col("sh").alias("sb"))
    scored = cand.join(sa, "ta").join(sb, "tb").select(
        "ta", "tb", (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"))
    similar = scored.where(F.col("similarity") >= threshold)
    # Pairs of texts in both orders plus each text with itself (identical shingle sets).
    text_pairs = similar.select("ta", "tb", "similarity").unionByName(
        similar.select(F.col("tb").alias("ta"), F.col("ta").alias("tb"), "similarity")).unionByName(
        texts.select(F.col("text_id").alias("ta"), F.col("text_id").alias("tb"), F.lit(1.0).alias("similarity")))
    # Expand text pairs to listing pairs through (text, account) pairs first, so
    # listings of the same account are never paired only to be thrown away.
    text_accounts = listings.select("text_id", "account_id").distinct()
    acc_pairs = (text_pairs
                 .join(text_accounts.select(F.col("text_id").alias("ta"), F.col("account_id").alias("acc_a")), "ta")
                 .join(text_accounts.select(F.col("text_id").alias("tb"), F.col("account_id").alias("acc_b")), "tb")
                 .where(~F.col("acc_a").eqNullSafe(F.col("acc_b"))))
    la = listings.select(F.col("text_id").alias("ta"), F.col("account_id").alias("acc_a"), F.col("list_id").alias("list_id_a"))
    lb = listings.select(F.col("text_id").alias("tb"), F.col("account_id").alias("acc_b"), F.col("list_id").alias("list_id_b"))
    pairs = acc_pairs.join(la, ["ta", "acc_a"]).join(lb, ["tb", "acc_b"]).where(F.col("list_id_a") < F.col("list_id_b"))
    return pairs.select("list_id_a", "list_id_b", "similarity")
