"""Reading the text tables and small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What counts as white space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % F.lit(folds)


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one struct, ``others``, where their names can't clash."""
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("-"), *others).alias("others"))


def put_back(rows: DataFrame, columns: list[str]) -> list[Column]:
    """The ``columns`` of a table whose others were ``set_aside``."""
    return [rows[c] if c in ("doc_id", "text") else rows["others"][c].alias(c) for c in columns]


def filled(text: Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(text, F.lit(""))


def without_blanks(text: Column) -> Column:
    out = text
    for blank in BLANKS:
        out = F.replace(out, F.lit(blank))
    return out
