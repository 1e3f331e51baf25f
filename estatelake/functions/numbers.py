"""Reading numbers out of JSON text.

Raw documents are parsed with every field as text: a JSON string gives its
content, a JSON number gives the number's text, and a JSON ``NaN`` or
``Infinity`` number gives the quoted text ``"NaN"``.  These expressions turn that
text into typed values and tell numbers apart from other text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number, surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

# How a JSON NaN / infinity number appears once read as text.
_SPECIAL_NUMBERS = {
    '"NaN"': float("nan"),
    '"Infinity"': float("inf"),
    '"+Infinity"': float("inf"),
    '"-Infinity"': float("-inf"),
}


def is_special_number(text: Column) -> Column:
    return text.isin(*_SPECIAL_NUMBERS)


def as_double(text: Column) -> Column:
    """JSON number or numeric text -> double; NULL for null or other text."""
    special = None
    for token, value in _SPECIAL_NUMBERS.items():
        special = (special if special is not None else F).when(text == token, F.lit(value))
    return special.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def as_long(text: Column) -> Column:
    """Number text -> long, accepting decimals that hold a whole number (1.7E12)."""
    exact = F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("long"))
    via_double = as_double(text)
    return F.coalesce(exact, F.when(via_double == F.floor(via_double), via_double.try_cast("long")))


def as_epoch_millis(text: Column) -> Column:
    """Epoch milliseconds given as an integer, a float or numeric text -> long."""
    exact = F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("long"))
    return F.coalesce(exact, as_double(text).try_cast("long"))


def as_int(text: Column) -> Column:
    """Integer text -> int; NULL for decimals, other text and null."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("int"))


def as_bool(text: Column) -> Column:
    return F.lower(F.trim(text)).try_cast("boolean")


def is_bad_number(text: Column, name: str, doc: Column) -> Column:
    """True when field ``name`` of ``doc``, read as ``text``, is a JSON string that is not a number.

    JSON numbers, booleans, arrays, objects and null are not text.
    """
    # Read as text, a boolean or an array looks like a string that spells one; the document tells them apart.
    unclear = text.isin("true", "false") | text.startswith("[") | text.startswith("{")
    other = text.isNotNull() & ~is_special_number(text) & ~text.rlike(DECIMAL_PATTERN)
    return other & (~unclear | doc.rlike(rf'"{name}"\s*:\s*"'))
