"""Functions on reference codes and numbers: cleaning, padding, prefixes, levels, numerals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from schedkit.functions.text import trim_ws

CODE_WIDTH = 8

# Valid Roman numeral in standard subtractive form, 1 to 3999, case ignored.
# The lookahead rejects the empty string; ``\z`` is the very end of the text.
ROMAN_RE = r"(?i)\A(?=[MDCLXVI])M{0,3}(C[MD]|D?C{0,3})(X[CL]|L?X{0,3})(I[XV]|V?I{0,3})\z"

# Values of the Roman numeral symbols.
ROMAN_SYMBOLS = {"M": 1000, "D": 500, "C": 100, "L": 50, "X": 10, "V": 5, "I": 1}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code_dots(c) -> Column:
    """Remove the dots of a dotted code (``0101.21.10`` -> ``01012110``)."""
    return F.regexp_replace(_col(c), r"\.", "")


def clean_code(c) -> Column:
    """Remove every character that is not a Unicode letter, digit or underscore."""
    return F.regexp_replace(_col(c), r"[^\p{L}\p{Nd}_]", "")


def pad_code(c, width: int = CODE_WIDTH) -> Column:
    """Right-pad with ``'0'`` to ``width`` characters; never truncate (bare ``rpad`` would)."""
    c = _col(c)
    return F.when(F.length(c) < width, F.rpad(c, width, "0")).otherwise(c)


def code_prefix(c, drop: int) -> Column:
    """The code without its last ``drop`` characters; ``''`` when it is shorter."""
    c = _col(c)
    return F.substring(c, F.lit(1), F.greatest(F.length(c) - drop, F.lit(0)))


def level_flags(code8) -> dict[str, Column]:
    """Which hierarchy level a padded code opens.

    A heading ends in ``0000``, a 5-digit subheading in a non-zero digit then
    ``000``, a 6-digit subheading in a non-zero digit then ``00``.  The three
    are mutually exclusive.
    """
    code8 = _col(code8)
    return {
        "heading": F.coalesce(code8.endswith("0000"), F.lit(False)),
        "sub5": F.coalesce(code8.rlike(r"[1-9]000\z"), F.lit(False)),
        "sub6": F.coalesce(code8.rlike(r"[1-9]00\z"), F.lit(False)),
    }


def is_roman(c) -> Column:
    """True when the text is a valid Roman numeral (case ignored); NULL stays NULL."""
    return _col(c).rlike(ROMAN_RE)


def roman_value(c) -> Column:
    """Integer value of a Roman numeral text, NULL when it is not a valid numeral.

    Computed with built-in expressions: the sum of symbol values minus twice
    the value of each subtracted symbol.
    """
    u = F.upper(_col(c))

    def count(p: str) -> Column:
        return F.regexp_count(u, F.lit(p))

    total = sum((count(s) * v for s, v in ROMAN_SYMBOLS.items()), F.lit(0))
    total = total - 2 * count("IV|IX") - 20 * count("XL|XC") - 200 * count("CD|CM")
    return F.when(is_roman(c), total.cast("int"))


def strict_int(c) -> Column:
    """Integer of a text that is, after trimming, an optional sign and ASCII digits.

    Anything else, and values outside 32-bit range, give NULL.
    """
    t = trim_ws(c)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("int"))


def digits_int(c) -> Column:
    """Integer of a text made of ASCII digits only (no sign, no trimming); else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("int"))


# The Roman numeral test and value in plain SQL (RE2 has no lookahead, so the
# empty text is excluded by its length), for reference queries.
ROMAN_SQL_RE = "(?i)^M{0,3}(C[MD]|D?C{0,3})(X[CL]|L?X{0,3})(I[XV]|V?I{0,3})$"


def is_roman_sql(expr: str) -> str:
    return f"(regexp_matches({expr}, '{ROMAN_SQL_RE}') AND length({expr}) > 0)"


def roman_value_sql(expr: str) -> str:
    """SQL expression of ``roman_value``."""
    def count(pattern: str) -> str:
        return f"len(regexp_extract_all(upper({expr}), '{pattern}'))"
    total = " + ".join(f"{v} * {count(s)}" for s, v in ROMAN_SYMBOLS.items())
    total += f" - 2 * {count('IV|IX')} - 20 * {count('XL|XC')} - 200 * {count('CD|CM')}"
    return f"CASE WHEN {is_roman_sql(expr)} THEN CAST({total} AS INTEGER) END"
