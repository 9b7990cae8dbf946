"""Parsing coordinate text into doubles.

A coordinate is accepted when, after removing surrounding white space, it is a decimal number
with an optional sign, decimal point and exponent (`-122.4`, `+1.5`, `.5`, `4.5e1`). Anything
else (`N/A`, the empty string, `12,5`, `NaN`) is rejected. There is no range check here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number with optional sign, point and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing white space, Unicode white space included (no-break space, NEL, ...).
SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """The text with leading and trailing white space removed."""
    return F.regexp_replace(_col(c), SURROUNDING_SPACE, "")


def coordinate_is_valid(c: str | Column) -> Column:
    """True for NULL or parseable text, False for text that is not a decimal number."""
    c = _col(c)
    return c.isNull() | strip_space(c).rlike(DECIMAL_PATTERN)


def parse_coordinate(c: str | Column) -> Column:
    """The coordinate as DOUBLE; NULL for NULL and for text that does not parse."""
    c = _col(c)
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def strict_coordinate(c: str | Column, field: str) -> Column:
    """The coordinate as DOUBLE, raising a task error on text that does not parse.

    The check is part of the plan, so a job that writes this column fails during its own write
    and never reaches the commit of the layer it was replacing.
    """
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(
        coordinate_is_valid(c), strip_space(c).try_cast("double")
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {field} text: "), c)).cast("double")
    )
