"""Decoding the listing source's codes with literal maps (no joins needed)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelake.specs import CATEGORY_KIND, DEAL_LETTER, DEAL_TYPES, KIND_CATEGORY, SUBTYPE_COLUMN, SUBTYPE_LABELS


def _literal_map(pairs) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def deal_type_name(type_letter: Column) -> Column:
    """'s' -> 'Mua bán', 'u' -> 'Thuê', anything else NULL."""
    return F.try_element_at(_literal_map((k, v[1]) for k, v in DEAL_TYPES.items()), type_letter)


def deal_type_key(type_letter: Column) -> Column:
    """'s' -> 1, 'u' -> 2, anything else NULL."""
    return F.try_element_at(_literal_map((k, v[0]) for k, v in DEAL_TYPES.items()), type_letter)


def deal_of_type(type_letter: Column) -> Column:
    """'s' -> 'sell', 'u' -> 'rent', anything else NULL."""
    return F.try_element_at(_literal_map((v, k) for k, v in DEAL_LETTER.items()), type_letter)


def deal_of_request(request_type: Column) -> Column:
    """Crawl request type: 'u' is rent, anything else sell."""
    return F.when(request_type == "u", F.lit("rent")).otherwise(F.lit("sell"))


def kind_of_category(category: Column) -> Column:
    """1010 apartment, 1020 house, 1030 office, 1040 land; otherwise NULL."""
    return F.try_element_at(_literal_map(CATEGORY_KIND.items()), category.cast("int"))


def category_of_kind(kind: Column) -> Column:
    return F.try_element_at(_literal_map(KIND_CATEGORY.items()), kind)


def subtype_code(kind: Column) -> Column:
    """The row's own subtype code, read from its kind's subtype column."""
    expr = None
    for k, col in SUBTYPE_COLUMN.items():
        expr = (expr if expr is not None else F).when(kind == k, F.col(col).cast("int"))
    return expr


def subtype_label(kind: Column, code: Column) -> Column:
    """Label of a kind's subtype code; NULL for unknown codes."""
    pairs = [(f"{k}:{c}", label) for k, labels in SUBTYPE_LABELS.items() for c, label in labels.items()]
    return F.try_element_at(_literal_map(pairs), F.concat_ws(":", kind, code.cast("string")))


def subtype_rows() -> list[tuple[int, str, int, str]]:
    """(category code, kind, subtype code, label) for all 18 subtypes."""
    return [
        (KIND_CATEGORY[k], k, code, label)
        for k, labels in SUBTYPE_LABELS.items()
        for code, label in labels.items()
    ]


def subtype_values_sql() -> str:
    """The 18 subtypes as a SQL VALUES list: (category, kind, subtype, label)."""
    def q(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"
    return ", ".join(f"({c}, {q(k)}, {code}, {q(label)})" for c, k, code, label in subtype_rows())
