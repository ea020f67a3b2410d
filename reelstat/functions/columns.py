"""Column expressions built only from Spark's built-in functions.

Everything here returns a ``Column`` so it stays inside whole-stage code
generation; nothing evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

# The delivered files mark a missing value with this exact field text.
NULL_MARKER = "\\N"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade_bucket(year: str | Column, base: int = 1900) -> Column:
    """Decades since ``base``, the quotient truncated toward zero.

    1900-1909 give 0, 1999 gives 9, 1895 gives 0 (truncation, not floor) and
    1889 gives -1. A null year gives null.
    """
    # 64-bit arithmetic: any 32-bit year minus the base fits without overflow.
    diff = _col(year).cast("bigint") - F.lit(base).cast("bigint")
    # Subtracting the remainder (which takes the sign of the dividend) leaves an
    # exact multiple of ten, so the division truncates toward zero.
    return ((diff - diff % 10) / 10).cast(IntegerType())


def year_range_flag(year: str | Column, lo: int, hi: int) -> Column:
    """1 when ``lo <= year <= hi``, otherwise 0; a null year gives 0."""
    return F.when(_col(year).between(lo, hi), F.lit(1)).otherwise(F.lit(0)).cast(IntegerType())


def array_head(arr: str | Column, default: str = "None") -> Column:
    """First element of a list, or ``default`` when the list is null or empty."""
    a = _col(arr)
    return F.when(a.isNull() | (F.size(a) == 0), F.lit(default)).otherwise(F.element_at(a, 1))


def fill_default(c: str | Column, default) -> Column:
    """Replace a null by a fixed default; non-null values stay as they are."""
    if isinstance(default, list):
        lit = F.array(*[F.lit(v) for v in default]).cast(ArrayType(StringType()))
    else:
        lit = F.lit(default)
    return F.coalesce(_col(c), lit)


def decode_null(field: Column) -> Column:
    """A field that is exactly the null marker becomes null; other text is kept."""
    return F.nullif(field, F.lit(NULL_MARKER))


def split_fields(line: str | Column) -> Column:
    """Split a delivered line at TABs the way the file format defines it.

    Trailing empty fields are dropped: trailing TABs vanish, a line of TABs
    only gives no fields, and an empty line gives one empty field. Fields are
    returned verbatim (the null marker is not decoded here).
    """
    ln = _col(line)
    stripped = F.rtrim(ln, F.lit("\t"))
    # Only a line of TABs alone trims to "" from non-empty text; an empty line
    # splits to one empty field by itself.
    return (
        F.when((stripped == F.lit("")) & (ln != F.lit("")), F.array().cast(ArrayType(StringType())))
        .otherwise(F.split(stripped, "\t", -1))
    )


def split_list(field: str | Column) -> Column:
    """Turn a comma-separated field into a list by the file format's list rule.

    Trailing commas are dropped first: ``a,b,`` gives [a, b], ``a,,b`` gives
    [a, "", b], ``,`` gives [], ``,a`` gives ["", a] and an empty field gives
    [""]. Elements are not trimmed; order and repeats are kept. A null field
    gives a null list.
    """
    f = _col(field)
    stripped = F.rtrim(f, F.lit(","))
    # Only commas alone trim to "" from non-empty text; a null field stays null
    # and an empty field splits to [""] by itself.
    return (
        F.when((stripped == F.lit("")) & (f != F.lit("")), F.array().cast(ArrayType(StringType())))
        .otherwise(F.split(stripped, ",", -1))
    )


def is_int_text(field: str | Column) -> Column:
    """True when the text is an optionally signed run of ASCII digits within 32-bit range."""
    f = _col(field)
    return f.rlike(r"^[+-]?[0-9]+\z") & f.try_cast(IntegerType()).isNotNull()


def is_finite_decimal_text(field: str | Column) -> Column:
    """True when the text is a finite decimal number (sign, fraction, exponent allowed)."""
    f = _col(field)
    as_float = f.try_cast("float")
    return (
        f.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
        & as_float.isNotNull()
        & ~F.isnan(as_float)
        & (F.abs(as_float) != F.lit(float("inf")))
    )
