"""Column expressions for cleaning and parsing listing text.

Every function maps Columns to a Column built from Spark's own functions, so
the work stays inside whole-stage code generation; nothing here calls Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip understands it: Java's Unicode
# White_Space class plus the four information separators U+001C..U+001F.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
_WS_EDGES = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$"
_HAS_NON_WS = rf"(?U)[^\s\x{{1C}}-\x{{1F}}]"
BULLET = "•"

# Written for a null field by the surrogate key, so that null and text differ.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode white space from both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(_col(c), _WS_EDGES, "")


def full_address(number, line1, line2, line3) -> Column:
    """``"<number> <line1>, <line2>, <line3>"``; null if any part is null."""
    return F.concat(
        _col(number), F.lit(" "), _col(line1), F.lit(", "), _col(line2), F.lit(", "), _col(line3)
    )


def _summary_lines(c: Column) -> Column:
    """Lines split at every CR or LF, without the ones that are only white space."""
    return F.filter(F.split(c, "\r|\n"), lambda x: x.rlike(_HAS_NON_WS))


def clean_summary(c: Column | str) -> Column:
    """Accommodation summary as one line.

    Split at CR or LF, drop blank lines, trim bullets from both ends of each
    line and then white space, join with ``", "``. An indented bullet
    survives, a bullet-only line leaves an empty item, null stays null.
    """
    c = _col(c)
    items = F.transform(
        _summary_lines(c),
        lambda x: strip_ws(F.regexp_replace(x, f"^{BULLET}+|{BULLET}+$", "")),
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(items, ", "))


def clean_summary_loose(c: Column | str) -> Column:
    """As :func:`clean_summary`, but bullets and spaces are trimmed together and
    a null or empty summary gives ``""``."""
    c = _col(c)
    items = F.transform(
        _summary_lines(c),
        lambda x: strip_ws(F.regexp_replace(x, f"^[{BULLET} ]+|[{BULLET} ]+$", "")),
    )
    return F.coalesce(F.array_join(items, ", "), F.lit(""))


def number_from_text(c: Column | str) -> Column:
    """Keep only ASCII digits and dots and read a double; null if that fails.

    ``"88.25 kWh/m2/yr"`` reads as 88.252 because the 2 of m2 is kept.
    """
    kept = F.regexp_replace(_col(c), "[^0-9.]", "")
    return kept.try_cast("double")


def comma_part(c: Column | str, index: int) -> Column:
    """The ``index``-th comma-separated part (1-based, negative from the end),
    trimmed of spaces; ``""`` if there is no such part."""
    return F.trim(F.split_part(_col(c), F.lit(","), F.lit(index)))


def town_from_address(c: Column | str) -> Column:
    """Town: the second comma-separated part of a display address."""
    return comma_part(c, 2)


def postcode_from_address(c: Column | str) -> Column:
    """Postcode: the last comma-separated part of a display address."""
    return comma_part(c, -1)


def dimension_part(c: Column | str, index: int) -> Column:
    """Length (1) or width (2) text of a room dimension such as ``4.2m × 3.1m``."""
    normalised = F.lower(F.translate(_col(c), "×", "x"))
    return F.trim(F.split_part(normalised, F.lit("x"), F.lit(index)))


def parse_metres(t: Column | str) -> Column:
    """Metres from one dimension text.

    With a dot, digits and dots are read as a number; without one, the digits
    are centimetres. No digits or a failed read give null. Rounded to 2 places
    as ``round(v * 100) / 100``, halves away from zero.
    """
    t = _col(t)
    with_dot = F.regexp_replace(t, "[^0-9.]", "").try_cast("double")
    centimetres = F.regexp_replace(t, "[^0-9]", "").try_cast("double") / 100.0
    value = (
        F.when(t.contains("."), with_dot)
        .when(t.rlike("[0-9]"), centimetres)
        .otherwise(F.lit(None).cast("double"))
    )
    return F.round(value * 100.0) / 100.0


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``, nulls replaced
    by a marker, so that equal field tuples get equal keys."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def calendar_date(c: Column | str) -> Column:
    """The calendar date written at the start of a timestamp text, its offset
    ignored. Text that does not start with a full date fails the job."""
    text = _col(c).cast("string")
    full = text.isNull() | text.rlike(r"(?s)^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T\s].*)?$")
    wrong = F.raise_error(F.concat(F.lit("not a calendar date: "), text)).cast("date")
    return F.when(full, text.cast("date")).otherwise(wrong)


def link_to_json_url(link: Column | str, site: str, data_folder: str = "page-data",
                     suffix: str = "page-data.json") -> Column:
    """The payload URL of a listing link: every occurrence of the site root is
    replaced by ``<site>/<data_folder>`` and ``suffix`` is appended, even if
    nothing was replaced (literal text, not a pattern)."""
    return F.concat(
        F.replace(_col(link), F.lit(site), F.lit(f"{site}/{data_folder}")), F.lit(suffix)
    )


def address_key(c: Column | str) -> Column:
    """Normalised display address for matching: lower case, parts split at
    commas and trimmed, empty parts dropped, inner white space collapsed."""
    parts = F.transform(
        F.split(F.lower(_col(c)), ","),
        lambda p: F.regexp_replace(strip_ws(p), rf"(?U){WS_CLASS}+", " "),
    )
    return F.array_join(F.filter(parts, lambda p: p != ""), ", ")


def status_key(c: Column | str) -> Column:
    """Status compared without case or surrounding white space."""
    return F.lower(strip_ws(c))
