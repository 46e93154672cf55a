"""Strict field parsing for delimited point text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. No thousands separators, no words.
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
INTEGER = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line ends)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def drop_final_cr(c: Column | str) -> Column:
    """Drop one carriage return at the very end of a line."""
    text = _col(c)
    return F.when(text.endswith("\r"), F.regexp_replace(text, r"\r\z", "")).otherwise(text)


def split_fields(c: Column | str, sep: str, regex: bool = False) -> Column:
    """Split on a delimiter, taken literally unless ``regex`` is true.

    Trailing empty fields are kept, so ``a;b;;`` has four fields.
    """
    pattern = sep if regex else re.escape(sep)
    return F.split(_col(c), pattern, -1)


def field(parts: Column, i: int) -> Column:
    """The ``i``-th field (0-based); null when the line is shorter."""
    return F.get(parts, i)


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text to a finite double; null for anything else."""
    s = strip_blanks(c)
    v = s.try_cast("double")
    # The cast also reads words such as NaN, and a number too big as infinity.
    return F.when(s.rlike(DECIMAL) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_int_id(c: Column | str) -> Column:
    """Trimmed decimal integer text to a 64-bit id; null if not one or too big."""
    s = strip_blanks(c)
    return F.when(s.rlike(INTEGER), s.try_cast("bigint"))
