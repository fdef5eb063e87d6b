"""Field-level expressions of the feed decoder.

All checks are JVM-side regular expressions and casts, so decoding stays inside whole-stage
codegen. The rules follow the JVM number parsers the feed was specified against:
``Integer.parseInt`` for integers (sign and ASCII digits, no blanks, 32-bit range) and
``Double.parseDouble`` for prices (blanks around, decimal, exponent, d/f suffix, hex floats,
NaN and Infinity spelled exactly so).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer.parseInt syntax: an optional sign, then ASCII digits only.
INT_PATTERN = r"^[+-]?[0-9]+\z"

# Double.parseDouble syntax: leading/trailing chars up to U+0020, optional sign, then NaN,
# Infinity, a decimal with optional exponent, or a hexadecimal float with binary exponent;
# decimals and hex floats may end in one of f, F, d, D.
DOUBLE_PATTERN = (
    r"^[\x00-\x20]*[+-]?("
    r"NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?"
    r")[\x00-\x20]*\z"
)


def split_fields(value: Column | str) -> Column:
    """Cut a line at every tab, keeping empty and trailing empty fields."""
    return F.split(F.col(value) if isinstance(value, str) else value, "\t", -1)


def as_int(text: Column) -> Column:
    """The integer a field spells, or null when it does not spell one within 32 bits."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def as_double(text: Column) -> Column:
    """The double a field spells in JVM syntax, or null when it does not."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def int_field_ok(text: Column) -> Column:
    return as_int(text).isNotNull()


def optional_field_ok(text: Column) -> Column:
    return (text == F.lit("")) | as_int(text).isNotNull()


def double_field_ok(text: Column) -> Column:
    return as_double(text).isNotNull()


def observation_week(day: Column | str) -> Column:
    """Week number of a day number: (d - 3) div 7 + 1, the quotient truncated toward zero.

    Week 1 covers days -3 to 9 because truncation folds quotients of -6..6 days onto 0; the
    numbers keep counting across years. Casting the exact quotient to a long truncates toward
    zero, as integer division does; long arithmetic keeps the 32-bit extremes from overflowing.
    """
    d = F.col(day) if isinstance(day, str) else day
    return ((d.cast("long") - F.lit(3)) / F.lit(7)).cast("long").__add__(F.lit(1)).cast("int")
