"""Shared text helpers: Unicode-aware whitespace, stripping and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it.  Under the (?U) flag Java's
# \s is Unicode White_Space; Python also counts the four information
# separators.  Every pattern using WS must start with the U flag.
U = "(?U)"
WS = r"[\s\x{1c}-\x{1f}]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip()``)."""
    return F.regexp_replace(col_of(c), f"{U}^{WS}+|{WS}+$", "")


def first_group(text: Column | str, pattern: str, group: int = 1) -> Column:
    """The capture group of the first match, or null when nothing matches.

    The group must be non-empty whenever the pattern matches, so an empty
    extract means no match and a single regex pass suffices.
    """
    return F.nullif(F.regexp_extract(col_of(text), pattern, group), F.lit(""))


def is_decimal_text(c: Column) -> Column:
    """True when ``c`` is digits with at most one dot and at least one digit."""
    return c.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")


def python_float_text(x: Column | str) -> Column:
    """Format a double the way Python's ``repr(float)`` does.

    Java prints the same shortest round-trip digits but switches to exponent
    form outside [1e-3, 1e7) and spells it ``1.0E7``.  Python keeps plain
    notation in [1e-4, 1e16) and writes exponents as ``1e+16`` / ``1e-05``.
    Null stays null; NaN and infinities get Python's spelling.
    """
    v = col_of(x)
    s = v.cast("string")
    neg = s.startswith("-")
    sign = F.when(neg, F.lit("-")).otherwise(F.lit(""))
    mant = F.regexp_replace(F.substring_index(s, "E", 1), "^-", "")
    exp = F.substring_index(s, "E", -1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        F.isnan(v), F.lit("nan")
    ).when(v == float("inf"), F.lit("inf")).when(v == float("-inf"), F.lit("-inf")).when(
        ~s.contains("E"), s
    ).otherwise(_sci_to_python(sign, digits, exp))


def _sci_to_python(sign: Column, digits: Column, exp: Column) -> Column:
    nd = F.length(digits)
    head = F.substring(digits, 1, 1)
    tail = F.substring(digits, F.lit(2), F.greatest(nd - 1, F.lit(0)))
    py_sci = F.concat(
        sign,
        head,
        F.when(nd > 1, F.concat(F.lit("."), tail)).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string"))).otherwise(F.abs(exp).cast("string")),
    )
    padded = F.rpad(digits, exp + 1, "0")
    frac = F.substring(digits, exp + 2, F.greatest(nd - exp - 1, F.lit(0)))
    py_big = F.concat(sign, padded, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    py_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    return (
        F.when((exp >= 16) | (exp < -4), py_sci)
        .when(exp >= 0, py_big)
        .otherwise(py_small)
    )
