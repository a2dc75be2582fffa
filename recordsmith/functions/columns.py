"""Column expressions used by the jobs; all but ``resolve_url`` run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript trim() whitespace as a Java regex character class.
_JS_WS = r"[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def trim_text(c: Column) -> Column:
    """Trim like JavaScript: also strips tabs, newlines, no-break spaces and the BOM."""
    return F.regexp_replace(c, f"^{_JS_WS}+|{_JS_WS}+$", "")


def collapse_ws(c: Column) -> Column:
    """Collapse runs of HTML whitespace into one space, then trim."""
    return trim_text(F.regexp_replace(c, r"[ \t\n\r\f]+", " "))


def squeeze(c: Column) -> Column:
    """Every run of white space as one space, none at the ends; null when nothing is left."""
    return blank_to_null(F.trim(F.regexp_replace(c, f"{_JS_WS}+", " ")))


def blank_to_null(c: Column) -> Column:
    """Listing policy: absent or blank values become null."""
    return F.nullif(c, F.lit(""))


def null_to_blank(c: Column) -> Column:
    """Profile policy: absent values become the empty string."""
    return F.coalesce(c, F.lit(""))


def location_label(city: Column, state: Column) -> Column:
    """``city + ", " + state``; two blanks give ``", "``."""
    return F.concat(null_to_blank(city), F.lit(", "), null_to_blank(state))


def leading_int(c: Column) -> Column:
    """The leading integer of a text, like ``parseInt(text, 10)``: '3rd' -> 3, '...' -> null."""
    digits = F.regexp_extract(trim_text(c), r"^[+-]?[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("long"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def iso_timestamp(ts: Column) -> Column:
    """UTC ISO-8601 text with milliseconds and ``Z`` (``2023-11-14T22:13:20.123Z``).

    Built from epoch milliseconds, so the session time zone does not matter.
    """
    ms = F.unix_millis(ts)
    day_ms = F.pmod(ms, F.lit(86_400_000))
    return F.when(ts.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        utc_date(ts).cast("string"),
        (day_ms / 3_600_000).cast("int"),
        (F.pmod(day_ms, F.lit(3_600_000)) / 60_000).cast("int"),
        (F.pmod(day_ms, F.lit(60_000)) / 1000).cast("int"),
        F.pmod(day_ms, F.lit(1000)).cast("int")))


def camel_case(c: Column) -> Column:
    """Remove each ``_`` directly before ``a``-``z`` and upper-case that letter.

    ``a__b`` -> ``a_B``, ``_id`` -> ``Id``, ``x_1`` unchanged.
    """
    parts = F.split(c, "_(?=[a-z])", -1)
    return F.array_join(F.transform(parts, lambda p, i: F.when(
        i == 0, p).otherwise(F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))), "")


def fallback_key(*cols: Column) -> Column:
    """First non-empty value among ``cols``."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def json_line_is_object(line: Column) -> Column:
    """True when ``line`` is exactly one strict JSON object (surrounding whitespace allowed).

    The line is read as the first of two elements of an array.  Anything after
    the object, a closing bracket too, then changes the array or breaks it.
    The second element is a hash of the line, which the line cannot hold itself.
    """
    mark = F.xxhash64(line).cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parts = F.from_json(F.concat(F.lit("["), line, F.lit(","), mark, F.lit("]")), "array<string>", strict)
    return F.coalesce(line.rlike(r"^[ \t\r\n]*\{") & (F.size(parts) == 2) & (F.get(parts, 1) == mark), F.lit(False))


def resolve_url(href: Column, page_url: Column) -> Column:
    """Resolve ``href`` against the origin of ``page_url`` as a browser would."""
    from recordsmith.functions.urls import resolve_url_udf
    return resolve_url_udf(href, page_url)
