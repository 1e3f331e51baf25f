"""Lines that occur again, with up to two characters edited, removed from all places but the first.

Short lines may differ by less: by one edit under 24 characters, by none under 12.  Of
two lines within two edits, cut into three segments, one segment at least is left
whole; within one edit, one of two.  So each line is indexed by its segments, and looked
up by the few substrings, given both lengths, that such a segment could have become.
Pairs that meet are verified with edit distance in a band as wide as the edits allowed.
"""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import tables
from estatelake.llm.exact_copies import MAX_CELLS, maybe_repeated, repeated_cells
from estatelake.session import shared_dir

EDITS = 2
# Characters that the shorter of two lines must have for each edit, so that short lines that say different things stay apart.
PER_EDIT = 12


def _segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """``key, line_id, own`` for every segment that a line has (``own``), or that a similar line, no longer, may have kept.

    A line is cut into one segment more than the edits that its length allows.  For each such number and each segment,
    a similar line may be ``less`` characters shorter and its segment moved by ``move``: edits before a segment move it,
    and so do those after it.  These steps are rows, not columns, which keeps the compiled code small.
    """
    steps = [(n, less, i, move) for n in range(1, edits + 1) for less in range(n + 1) for i in range(n + 1)
             for move in range(-i, i + 1) if abs(move - less) <= n - i]
    names = ("edits", "less", "number", "move")
    listed = F.array(*[F.struct(*[F.lit(x).alias(c) for c, x in zip(names, step)]) for step in steps])
    # A line may have as many edits as it or a similar, shorter one allows.
    rows = lines.withColumn("length", F.char_length("line")).select("*", F.inline(listed)).where(
        f"length - less >= edits * {PER_EDIT} AND (edits = {edits} OR length - less < (edits + 1) * {PER_EDIT})")
    other, parts = F.col("length") - F.col("less"), F.col("edits") + 1
    # Sizes differ by one at most; the longer segments come last.
    size, first_longer = F.floor(other / parts).cast("int"), parts - other % parts
    start = size * F.col("number") + F.greatest(F.lit(0), F.col("number") - first_longer) + F.col("move")
    text = F.substring("line", start + 1, size + (F.col("number") >= first_longer).cast("int"))
    return rows.select(F.xxhash64(other, "edits", "number", text).alias("key"), "line_id", F.expr("less = 0 AND move = 0").alias("own"))


def _known(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key`` may be in ``wanted``; the others needn't be shuffled to meet it."""
    cells = 1 << max(15, min(MAX_CELLS, 16 * max(1, wanted.count())).bit_length() - 1)
    return maybe_repeated(rows, key, repeated_cells(wanted.select(key).union(wanted.select(key)), key, cells), cells, "_known")


def _blank(line: Column) -> Column:
    return F.btrim(line, F.lit(tables.BLANKS)) == ""


def letter_counts(line: Column) -> Column:
    """How often each letter from a to z occurs, modulo 4, as Gray code: one edit changes two bits at most."""
    count = lambda letter: F.octet_length(line) - F.octet_length(F.replace(line, letter, F.lit("")))
    letters = F.array(*[F.lit(x) for x in ascii_lowercase])
    packed = lambda counts: counts.bitwiseXOR(F.shiftright(counts, 1).bitwiseAND(0x5555555555555))
    return F.aggregate(letters, F.lit(0).cast("bigint"), lambda sum_, x: sum_ * 4 + count(x).bitwiseAND(3), packed)


def similar_lines(lines: DataFrame, once: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs ``a, b`` of ids of different lines (``line_id, line``) within ``edits`` edits, or fewer where one is short.

    ``once`` holds every line once.  Most lines share no segment with another and drop out before any pair is made.
    Lines that share one but whose letters differ by more than the edits explain don't become a pair, so the versions of
    a line with other words in it stay apart early on.
    """
    keys = _segment_keys(once, edits)
    meets = "x.key = y.key AND x.line_id <> y.line_id AND (x.own OR y.own)"
    shared = keys.alias("x").join(keys.alias("y"), F.expr(meets), "left_semi").checkpoint()
    wanted = shared.select("line_id").distinct().checkpoint()
    texts = _known(lines.select("line_id", "line"), "line_id", wanted).where("_known").select("line_id", "line")
    texts = texts.join(wanted, "line_id").groupBy("line_id").agg(F.first("line").alias("line"))
    texts = texts.withColumn("letters", letter_counts(F.col("line"))).checkpoint()
    met = shared.join(texts.select("line_id", "letters"), "line_id")
    near = F.bit_count(F.col("x.letters").bitwiseXOR(F.col("y.letters"))) <= 2 * edits
    pairs = met.where("own").alias("x").join(met.alias("y"), F.expr("x.key = y.key AND x.line_id <> y.line_id") & near)
    pairs = pairs.select(F.least("x.line_id", "y.line_id").alias("a"), F.greatest("x.line_id", "y.line_id").alias("b")).distinct()
    both = pairs.join(texts.select("line_id", "line").toDF("a", "x"), "a").join(texts.select("line_id", "line").toDF("b", "y"), "b")
    allowed = F.floor(F.least(F.char_length("x"), F.char_length("y")) / PER_EDIT)
    return both.where(F.levenshtein("x", "y", edits).between(0, allowed)).select("a", "b")


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` with two more columns, ``n_lines`` and ``n_removed``, and with repeated lines gone from ``text``.

    A line goes if an equal or similar one comes earlier: in a document with a smaller id, or further up.  Blank
    lines, also those that end in a carriage return, stay.  NULL stays NULL with no lines.  Rows equal in id and text
    are one document stored twice.  Columns that already have the names of the new ones are replaced.
    """
    shared_dir(docs.sparkSession)
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    lines = texts.select("doc_id", "_row", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(~_blank(F.col("line")))
    lines = lines.withColumn("line_id", F.xxhash64("line"))
    places = lines.select("line_id", F.struct("doc_id", "_row", "at").alias("place"))
    firsts = places.groupBy("line_id").agg(F.min("place").alias("first")).checkpoint()
    once = lines.select("_row", "at", "line").join(
        firsts.select("line_id", "first._row", "first.at"), ["_row", "at"])
    links = similar_lines(lines.select("line_id", "line"), once, edits).checkpoint()
    # A line similar to an earlier one has no place where it stays.
    earlier = links.union(links.select("b", "a")).toDF("line_id", "other").join(firsts, "line_id").join(
        firsts.toDF("other", "before"), "other").where("before < first").select("line_id").distinct()
    stays = firsts.join(earlier, "line_id", "left_anti").select("first.*").select("_row", "at")
    kept = stays.groupBy("_row").agg(F.collect_set("at").alias("_kept"))
    rows = tables.set_aside(docs).withColumn("_row", F.xxhash64("doc_id", "text"))
    # Documents that keep all their lines are not rewritten.
    split = F.split("text", "\n")
    full = F.size(F.filter(split, lambda x: ~_blank(x)))
    joined = rows.join(kept, "_row", "left").withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(full))
    keep = F.coalesce("_kept", F.array().cast("array<int>"))
    left = F.filter(split, lambda x, i: _blank(x) | F.array_contains(keep, i))
    text = F.when(F.size(keep) == F.col("n_lines"), F.col("text")).otherwise(F.array_join(left, "\n"))
    done = joined.select("doc_id", text.alias("text"), "others", "n_lines", (F.col("n_lines") - F.size(keep)).alias("n_removed"))
    return done.select(*tables.put_back(done, names), "n_lines", "n_removed")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many repeat an earlier one, and a digest of the text left."""
    done = without_repeated_lines(tables.read(spark, folder, "documents"))
    return done.select("doc_id", "n_lines", "n_removed", F.sha2(tables.filled(F.col("text")), 256).alias("text_sha256"))
