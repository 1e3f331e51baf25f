"""Typing raw ad documents.

A raw document is one JSON object per row (column ``doc``) stored under its
feed (``deal``, ``kind``).  Any field may be absent, JSON null, a number, or a
number written as text.  Documents are parsed once with every wanted field as
text (Spark's JSON reader skips the rest), then each field is typed by its
declared type.  Undeclared fields are dropped, absent ones become NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.functions import numbers
from estatelake.specs import NUMBER_FIELDS, kind_fields

EPOCH_FIELDS = ("list_time", "orig_list_time")
_JSON = "_fields"


def text_schema(names: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in dict.fromkeys(names)])


def with_field_text(docs: DataFrame, names: Iterable[str], doc_col: str = "doc") -> DataFrame:
    """Adds a struct column holding the raw text of each named field."""
    return docs.withColumn(_JSON, F.from_json(F.col(doc_col), text_schema(names)))


def field_text(name: str) -> Column:
    return F.col(f"{_JSON}.{name}")


def typed_value(text: Column, name: str, typ: str) -> Column:
    """Raw field text -> value of its declared type (NULL when it does not parse)."""
    if name in EPOCH_FIELDS:
        return numbers.as_epoch_millis(text)
    if typ == "long":
        return numbers.as_long(text)
    if typ == "int":
        return numbers.as_int(text)
    if typ == "double":
        return numbers.as_double(text)
    if typ == "bool":
        return numbers.as_bool(text)
    return text


def bad_number_flag(doc: Column) -> Column:
    """True when any number field holds text that is not a number."""
    flags = [numbers.is_bad_number(field_text(n), n, doc) for n in NUMBER_FIELDS]
    return F.coalesce(F.greatest(*flags), F.lit(False))


def conform_documents(docs: DataFrame, fields: Iterable[tuple[str, str]], keep: Iterable[str] = ("doc_id", "deal", "kind"),
                      with_bad_number: bool = True) -> DataFrame:
    """Raw documents -> one typed column per declared field.

    Adds ``bad_number`` (text that is not a number in a number field) when asked.
    """
    fields = list(fields)
    wanted = [n for n, _ in fields] + (list(NUMBER_FIELDS) if with_bad_number else [])
    parsed = with_field_text(docs, wanted)
    cols = [F.col(c) for c in keep]
    cols += [typed_value(field_text(n), n, t).alias(n) for n, t in fields]
    if with_bad_number:
        cols.append(bad_number_flag(F.col("doc")).alias("bad_number"))
    return parsed.select(*cols)


def conform_kind(docs: DataFrame, kind: str, keep: Iterable[str] = ("doc_id", "deal", "kind")) -> DataFrame:
    """Documents of one kind typed against that kind's fixed listing schema."""
    return conform_documents(docs.where(F.col("kind") == kind), kind_fields(kind), keep)


def listing_times(docs: DataFrame) -> DataFrame:
    """Adds numeric ``list_time`` and ``orig_list_time`` (ms) read from each document."""
    parsed = with_field_text(docs, EPOCH_FIELDS)
    return parsed.select(
        *[F.col(c) for c in docs.columns],
        *[numbers.as_epoch_millis(field_text(n)).alias(n) for n in EPOCH_FIELDS],
    )


def document_keys(doc: Column) -> Column:
    """Top-level keys of a JSON object text (NULL if it is not an object); bare NaN values are accepted."""
    return F.map_keys(F.from_json(doc, "map<string,string>"))
