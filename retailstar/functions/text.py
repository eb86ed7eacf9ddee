"""Column expressions for cleaning text feeds.

Every function here takes and returns a ``Column`` and compiles to built-in
Spark expressions, so cleaning stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV reader with pandas' default settings treats as missing.
# A feed cell holding exactly one of these values is read as NULL.
NULL_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A finite decimal number: optional sign, digits with an optional point and
# fraction (or a bare fraction), and an optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive ``datetime``, independent of any time zone.

    ``lit(datetime)`` makes a zone-aware timestamp through the Python and
    session time zones; comparing it with wall-clock columns could shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def null_markers_to_null(c: Column) -> Column:
    """NULL when the text is exactly one of ``NULL_MARKERS``, else unchanged."""
    return F.when(~c.isin(*NULL_MARKERS), c)


_MARKER_LIST = ", ".join("'" + m.replace("\\", "\\\\").replace("'", "\\'") + "'" for m in NULL_MARKERS)


def null_markers_to_null_by_name(name: str) -> Column:
    """``null_markers_to_null`` of a named text column, built as one SQL expression.

    Equivalent to the Column form; a single expression keeps building wide
    feed projections cheap on the driver.
    """
    q = "`" + name.replace("`", "``") + "`"
    return F.expr(f"CASE WHEN {q} IN ({_MARKER_LIST}) THEN NULL ELSE CAST({q} AS STRING) END")


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, newlines).

    ``trim`` without a character set only removes spaces; ``btrim`` with the
    white-space set does the job without a regular expression.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def title(c: Column) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter; lower-case the rest.

    ``initcap`` only starts words after a space, so the text is first split at
    every non-letter/letter boundary and each piece is capitalised.
    """
    return F.array_join(F.transform(F.split(c, _WORD_START), lambda w: F.initcap(w)), "")


def is_decimal_text(c: Column) -> Column:
    """True when ``c`` (already stripped) reads as a finite decimal number."""
    return c.rlike(DECIMAL_TEXT)


def number_from_text(c: Column, data_type: str = "decimal(10,2)") -> Column:
    """Parse a number held as text.

    The text is stripped; anything that is not a finite decimal number
    (letters, thousands commas, currency signs, NaN, infinity) gives NULL.
    Casting to a decimal rounds half away from zero; a value that does not fit
    the type gives NULL.
    """
    return decimal_from_stripped(strip(c), data_type)


def decimal_from_stripped(t: Column, data_type: str = "decimal(10,2)") -> Column:
    """``number_from_text`` for text that is already stripped."""
    return F.when(is_decimal_text(t), t.try_cast(data_type))


def whole_number(d: Column, data_type: str = "int") -> Column:
    """A decimal that is whole (``2.0``) as ``data_type``; fractions and overflow give NULL."""
    return F.when(d == F.floor(d), d.try_cast(data_type))


def whole_number_from_text(c: Column, data_type: str = "int") -> Column:
    """Parse a whole number held as text: ``2`` and ``2.0`` give 2; fractions give NULL.

    In bulk cleaning, parse with ``number_from_text`` in one projection and
    apply ``whole_number`` in the next, so the text is parsed once.
    """
    return whole_number(number_from_text(c, "decimal(38,18)"), data_type)
