"""Text normalisation helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex: any Unicode white space.
WHITESPACE = r"(?U)\s+"


@F.pandas_udf(T.StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def nfc(text: Column) -> Column:
    """Unicode NFC form (Spark has no built-in; vectorised through Arrow)."""
    return _nfc(text)


def collapse_spaces(text: Column) -> Column:
    """Runs of white space -> one space, trimmed."""
    return F.trim(F.regexp_replace(text, WHITESPACE, " "))


def canonical_name(text: Column) -> Column:
    """NFC, trimmed, white space collapsed, lower-cased: for comparing spellings."""
    return F.lower(collapse_spaces(nfc(text)))


def words(text: Column) -> Column:
    """Lower-cased words split on white space, empty pieces removed."""
    return F.filter(F.split(F.lower(text), WHITESPACE), lambda w: w != "")
