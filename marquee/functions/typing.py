"""Column expressions that turn dump text into typed values.

Two typings exist:

* the repaired typing (``clean``), used by every load: the dump's missing
  marker, empty text and NULL all become NULL; integers may carry surrounding
  spaces; ratings are read straight to double; flags accept ``0``/``1`` as
  well as ``true``/``false``;
* the ``compat`` typing, which is what a plain Spark CSV read of the dump
  file with a fixed schema and default options makes of the same text: the
  missing marker stays literal in string columns, quotes are interpreted,
  ``0``/``1`` flags are not understood and ratings pass through a 32-bit
  float. It rebuilds each tab-separated line and parses it with Spark's own
  CSV parser (``from_csv``), so every quirk of that reader is reproduced.

Everything here is a built-in Spark expression, so typing stays inside
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dump's marker for a missing value: backslash followed by N.
MISSING_MARKER = "\\N"

# An optional sign and digits, up to the very end: "$" would allow a line break after them.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction, or
# a fraction alone. Exponents, NaN and infinities are not decimal numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Flag words understood by the repaired typing, compared in lower case.
CLEAN_TRUE = ("1", "true")
CLEAN_FALSE = ("0", "false")


def is_missing(c: Column) -> Column:
    """True where a field is NULL, empty or the missing marker."""
    return c.isNull() | (c == "") | (c == MISSING_MARKER)


def as_text(c: Column) -> Column:
    """Repaired string typing: missing values become NULL, all else is kept as written."""
    return F.when(~is_missing(c), c)


def as_int(c: Column) -> Column:
    """Repaired integer typing: trimmed optional sign and digits within 32 bits, else NULL."""
    trimmed = F.trim(c)
    return F.when(~is_missing(c) & trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def as_double(c: Column) -> Column:
    """Repaired rating typing: a trimmed decimal number read straight to double, else NULL."""
    trimmed = F.trim(c)
    return F.when(~is_missing(c) & trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def as_flag(c: Column) -> Column:
    """Repaired flag typing: 0/false and 1/true in any case, else NULL."""
    lowered = F.lower(c)
    return (
        F.when(lowered.isin(*CLEAN_TRUE), F.lit(True))
        .when(lowered.isin(*CLEAN_FALSE), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def as_float_widened(c: Column) -> Column:
    """A trimmed decimal number read as the nearest 32-bit float, widened exactly to double."""
    trimmed = F.trim(c)
    return F.when(
        ~is_missing(c) & trimmed.rlike(DECIMAL_PATTERN),
        trimmed.try_cast("float").cast("double"),
    )


CLEAN_TYPERS = {
    "string": as_text,
    "int": as_int,
    "double": as_double,
    "boolean": as_flag,
}

# Column types of the plain CSV read, by field kind; ratings are read as 32-bit floats.
CSV_TYPES = {"string": "STRING", "int": "INT", "double": "FLOAT", "boolean": "BOOLEAN"}


def dump_text(fields: list[Column]) -> Column:
    """A line's fields joined by tabs, as the dump file holds it.

    Trailing NULL fields are left out, so a line that ended early ends early
    in the text too; a NULL before the last present field is an empty field,
    so later fields keep their positions.
    """
    last_present = F.greatest(*[F.when(c.isNotNull(), F.lit(i + 1)).otherwise(F.lit(0)) for i, c in enumerate(fields)])
    padded = F.array(*[F.coalesce(c, F.lit("")) for c in fields])
    return F.array_join(F.slice(padded, F.lit(1), last_present), "\t")


def compat_parsed(fields: list[Column], kinds: list[str]) -> Column:
    """The line of the given fields parsed by Spark's CSV parser with a tab separator and default options.

    A struct with fields ``_0``, ``_1``, ... typed by kind; ratings come back
    as 32-bit floats.
    """
    schema = ", ".join(f"_{i} {CSV_TYPES[k]}" for i, k in enumerate(kinds))
    return F.from_csv(dump_text(fields), schema, {"sep": "\t"})
