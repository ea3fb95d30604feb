"""Column expressions shared by the jobs: regex classes, path parts, casing, time buckets.

All of these compile to JVM expressions, so they stay inside whole-stage codegen.

Source-code patterns follow Python regular-expression semantics. Spark runs Java
regular expressions, so the Python character classes are spelled out:

* ``PY_W`` is Python's Unicode ``\\w``: letters, numbers and the underscore.
* ``PY_S`` is Python's Unicode ``\\s``: the characters for which ``str.isspace`` holds.
* The ``(?md)`` prefix makes ``^`` match at the start and after ``\\n`` only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's whitespace characters (str.isspace), as a Java character-class body.
PY_WS_BODY = (r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
PY_S = f"[{PY_WS_BODY}]"
PY_NOT_S = f"[^{PY_WS_BODY}]"
# Python's Unicode word character.
PY_W = r"[\p{L}\p{N}_]"
# Multi-line anchors that treat only "\n" as a line end.
LINES = "(?md)"


def py_regex(pattern: str, multiline: bool = True) -> str:
    """Translate a Python pattern using \\w, \\s and \\S into the Java dialect."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            out.append({"w": PY_W, "s": PY_S, "S": PY_NOT_S}.get(nxt, ch + nxt))
            i += 2
            continue
        out.append(ch)
        i += 1
    return (LINES if multiline else "(?d)") + "".join(out)


def strip_ws(col: Column) -> Column:
    """Python's ``str.strip()``: remove leading and trailing white space."""
    return F.regexp_replace(col, f"^{PY_S}+|{PY_S}+$", "")


def file_name(path: Column) -> Column:
    """The part of a '/'-separated path after its last '/'."""
    return F.substring_index(path, "/", -1)


def raw_suffix(path: Column) -> Column:
    """The file name's last suffix from its last '.', or '' when there is none.

    A dot that is the name's first character does not start a suffix, so '.py'
    has none and '..py' has '.py'.
    """
    return F.regexp_extract(file_name(path), r"(?s)^.+(\.[^.]*)$", 1)


def suffix(path: Column) -> Column:
    """Lower-cased last suffix of the file name ('' when none)."""
    return F.lower(raw_suffix(path))


def snake_case(name: Column) -> Column:
    """Snake case: '_' before each capitalised word and after a lower or digit, then lower."""
    step1 = F.regexp_replace(name, r"(?d)(.)([A-Z][a-z]+)", "$1_$2")
    step2 = F.regexp_replace(step1, r"([a-z0-9])([A-Z])", "$1_$2")
    return F.when(F.coalesce(name, F.lit("")) == "", F.lit("unknown")).otherwise(F.lower(step2))


def pascal_case(name: Column) -> Column:
    """Pascal case: split on '_', first character upper and the rest lower, joined."""
    parts = F.split(name, "_", -1)
    joined = F.array_join(
        F.transform(parts, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                              F.lower(F.substring(w, 2, 1 << 30)))), "")
    return F.when(F.coalesce(name, F.lit("")) == "", F.lit("Unknown")).otherwise(joined)


def camel_case(name: Column) -> Column:
    """Pascal case with its first character lower-cased; the name itself if that is empty."""
    p = pascal_case(name)
    lowered = F.concat(F.lower(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    return (F.when(F.coalesce(name, F.lit("")) == "", F.lit("unknown"))
            .when(p == "", name).otherwise(lowered))


_MONDAY_1970_US = 4 * 86400 * 1_000_000  # 1970-01-05 00:00 UTC, the first Monday
_WEEK_US = 7 * 86400 * 1_000_000


def iso_week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the ISO week holding ``ts``, independent of the session zone."""
    us = F.unix_micros(ts)
    start = F.floor((us - F.lit(_MONDAY_1970_US)) / F.lit(_WEEK_US)) * F.lit(_WEEK_US) \
        + F.lit(_MONDAY_1970_US)
    return F.timestamp_micros(start.cast("long"))


def month_start_utc(ts: Column) -> Column:
    """First instant (UTC) of the calendar month holding ``ts``, independent of the session zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 1_000_000)).cast("int"))
    return F.timestamp_micros((F.unix_date(F.trunc(day, "MM")).cast("long") * F.lit(86400 * 1_000_000)))


def add_months_utc(month_start: Column, n: int | Column) -> Column:
    """Month start ``n`` months after a month start (both UTC instants)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(month_start) / F.lit(86400 * 1_000_000)).cast("int"))
    return F.timestamp_micros(F.unix_date(F.add_months(day, n)).cast("long") * F.lit(86400 * 1_000_000))

