"""Column expressions used across the registry operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: the Unicode white space set plus the
# ASCII file, group, record and unit separators. Spark's trim() only removes spaces.
_WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_WS = f"^{_WS_CLASS}+|{_WS_CLASS}+$"
_INNER_WS = f"{_WS_CLASS}+"


def lit_date(value: date | str) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value)


def utc_day(ts: Column) -> Column:
    """The calendar day of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (not only spaces)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def squeeze_ws(col: Column) -> Column:
    """Strip the ends and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(col), _INNER_WS, " ")


def blank_to_null(col: Column) -> Column:
    """Stripped text, or NULL when nothing is left."""
    stripped = strip_ws(col)
    return F.when(stripped != "", stripped)


def join_names(*cols: Column) -> Column:
    """Name parts joined by one space, NULL parts skipped ('' parts are kept)."""
    return F.concat_ws(" ", *cols)


def completed_months(on: Column, birth: Column) -> Column:
    """Completed calendar months from ``birth`` to ``on``, never below 0.

    Month difference, less one when ``on``'s day of month is earlier than the
    birth day. Unlike ``months_between`` this gives 0 from 31 January to
    29 February. NULL in gives NULL out.
    """
    months = (
        (F.year(on) - F.year(birth)) * 12
        + (F.month(on) - F.month(birth))
        - F.when(F.dayofmonth(on) < F.dayofmonth(birth), 1).otherwise(0)
    )
    return F.when(months < 0, F.lit(0)).otherwise(months).cast("int")


def raw_completed_months(on: Column, birth: Column) -> Column:
    """Completed months without the floor at 0 (negative before birth)."""
    return (
        (F.year(on) - F.year(birth)) * 12
        + (F.month(on) - F.month(birth))
        - F.when(F.dayofmonth(on) < F.dayofmonth(birth), 1).otherwise(0)
    ).cast("int")


def first_day_aged(birth: Column, months: Column) -> Column:
    """The first day on which a child has completed so many months. One born on
    the 31st completes a month without that day on the first of the next."""
    day = F.add_months(birth, months)
    return F.when(F.dayofmonth(day) < F.dayofmonth(birth), F.date_add(day, 1)).otherwise(day)


def half_up_ratio(num: Column, den: Column, factor: int = 1, scale: int = 2) -> Column:
    """``num * factor / den`` rounded half up to ``scale`` decimals, 0 when den is 0.

    Computed in exact integer arithmetic for non-negative inputs, so no float
    or decimal-division rounding can tip a value sitting on a half.
    """
    unit = 10 ** scale
    num_l = num.cast("long")
    den_l = den.cast("long")
    top = num_l * (2 * factor * unit) + den_l
    bottom = den_l * 2
    return F.when(den_l == 0, F.lit(0).cast(f"decimal(8,{scale})")).otherwise(
        (exact_div(top, bottom).cast("decimal(20,0)") / F.lit(unit)).cast(f"decimal(8,{scale})")
    )


def exact_div(top: Column, bottom: Column) -> Column:
    """Integer floor division of two non-negative longs, without float rounding."""
    whole = (top - F.pmod(top, bottom)).cast("decimal(38,0)")
    return (whole / bottom.cast("decimal(38,0)")).cast("long")


def percent(num: Column, den: Column) -> Column:
    """Percentage rounded half up to 2 decimals, 0 when the denominator is 0."""
    return half_up_ratio(num, den, factor=100)


def truncated_percent(num: Column, den: Column) -> Column:
    """Double-precision percentage truncated toward zero (29 of 50 is 57)."""
    return F.when(den == 0, F.lit(0)).otherwise(
        (num.cast("double") / den.cast("double") * 100).cast("int")
    )


def like_to_regex(pattern: str) -> str:
    """Translate a LIKE fragment into a Java regular expression.

    ``%`` and ``_`` are wildcards, a backslash makes the next character
    literal, and a trailing lone backslash stands for itself. The result
    matches anywhere in the text (Spark's ``rlike`` searches, it does not
    anchor), which is LIKE ``'%' || pattern || '%'``.
    """
    out = ["(?s)"]
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(_regex_literal(pattern[i + 1]))
            i += 2
            continue
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(_regex_literal(ch))
        i += 1
    return "".join(out)


def _regex_literal(ch: str) -> str:
    """One character as a Java regex literal."""
    return ch if ch.isalnum() else f"\\x{{{ord(ch):X}}}"


def contains_literal(text: Column, term: str) -> Column:
    """``text`` contains ``term`` as a literal substring (no wildcards)."""
    return F.instr(text, F.lit(term)) > 0


def padded_code(prefix: str, key: Column, width: int = 3) -> Column:
    """``prefix`` then ``key`` zero-padded to ``width`` digits, never truncated."""
    return F.format_string(f"{prefix}%0{width}d", key.cast("long"))


def digits_only(col: Column) -> Column:
    """Keep only the decimal digits of a text."""
    return F.regexp_replace(col, r"[^0-9]", "")
