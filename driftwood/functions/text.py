"""Descriptive event sentence and Python-style number text, on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def python_float_text(x: Column) -> Column:
    """Shortest round-trip text of a double, laid out like Python's ``repr``.

    Fixed notation for decimal exponents -4..15 with at least one digit after
    the point (``100.0``, ``0.00012``); otherwise ``d[.ddd]e±XX`` (``1e-05``,
    ``1e+16``). The JVM's shortest digits are reused and only re-laid out.
    """
    s = x.cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    is_sci = body.contains("E")
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    stripped = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    digits = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    n = F.length(digits)
    rest = F.lit(1000)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    big_int = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp + 1 - n, F.lit(0))), F.lit(".0"))
    big_frac = F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, rest))
    mant_py = F.when(n == 1, digits).otherwise(F.concat(digits.substr(F.lit(1), F.lit(1)), F.lit("."), digits.substr(F.lit(2), rest)))
    exp_py = F.concat(F.when(exp < 0, F.lit("e-")).otherwise(F.lit("e+")), F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string"))).otherwise(F.abs(exp).cast("string")))
    laid = (
        F.when(~is_sci, body)
        .when((exp >= -4) & (exp < 0), small)
        .when((exp >= 0) & (exp < 16) & (n <= exp + 1), big_int)
        .when((exp >= 0) & (exp < 16), big_frac)
        .otherwise(F.concat(mant_py, exp_py))
    )
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.concat(sign, laid))


def event_text() -> Column:
    """``event type is X category is Y platform is Z region is R[ price is P]``.

    Absent values read ``unknown``; the price part is left out when the price
    is null, NaN or zero (negative prices are kept).
    """
    def v(c):
        return F.coalesce(F.col(c), F.lit("unknown"))

    base = F.concat(
        F.lit("event type is "), v("event_type"), F.lit(" category is "), v("category"),
        F.lit(" platform is "), v("platform"), F.lit(" region is "), v("region"),
    )
    p = F.col("price")
    show = p.isNotNull() & ~F.isnan(p) & (p != 0)
    return F.when(show, F.concat(base, F.lit(" price is "), python_float_text(p))).otherwise(base)
