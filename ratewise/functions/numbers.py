"""Exact decimal arithmetic for rates and their changes.

Rates are stored as ``decimal(18,6)`` on arrival and ``decimal(18,4)`` in the
warehouse.  Decimal casts in Spark round half away from zero, which is the
rounding the warehouse declares.  Binary floating point is used only on the
change-feed wire.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE6 = "decimal(18,6)"
RATE4 = "decimal(18,4)"


def comma_number(text: Column, target: str) -> Column:
    """Parse a number written with a decimal comma; NULL when it is not one.

    ``,`` becomes ``.`` and the text is cast with ANSI rules, so ``10,0``
    is not an integer and ``abc`` or an empty string give NULL.
    """
    return F.translate(text, ",", ".").try_cast(target)


def round4(rate: Column) -> Column:
    return rate.cast(RATE4)


def change_abs(rate: Column, prev: Column) -> Column:
    """Signed difference ``rate - prev``; NULL without a previous rate."""
    return (rate - prev).cast(RATE4)


def change_ratio(rate: Column, prev: Column) -> Column:
    """``(rate - prev) / prev`` as a fraction at 6 decimals.

    Exact decimal division, rounded half away from zero; NULL when ``prev``
    is NULL or zero.
    """
    return F.try_divide(rate - prev, prev).cast(RATE6)


def double_to_rate(x: Column) -> Column:
    """A wire double as ``decimal(18,6)``, rounded half away from zero.

    The double is taken by its shortest decimal representation, so a value
    with at most 15 significant digits comes back unchanged.  Values that do
    not fit give NULL.
    """
    return x.try_cast(RATE6)
