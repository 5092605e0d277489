"""Numeric parsing and formatting expressions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# An optionally signed run of ASCII digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

# A finite decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_integer(c: Column, type_name: str = "bigint") -> Column:
    """The value of an optionally signed ASCII integer, or null when the text is not one
    or does not fit ``type_name``."""
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast(type_name))


def parse_finite_double(c: Column) -> Column:
    """The value of a finite decimal number, or null when the text is not one."""
    value = F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def _shortest(values: pd.Series) -> pd.Series:
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and np.isnan(v)):
            out.append("nan")
        else:
            out.append(np.format_float_positional(float(v), unique=True, trim="0"))
    return pd.Series(out, dtype=object)


@F.pandas_udf(StringType())
def shortest_decimal(values: pd.Series) -> pd.Series:
    """The shortest positional decimal that reads back as the same double.

    At least one digit follows the point and there is never an exponent; null and NaN
    print as ``nan``. Java's ``Double.toString`` is not always shortest before JDK 19 and
    switches to exponents, so this runs as a vectorised Arrow batch in Python.
    """
    return _shortest(values)
