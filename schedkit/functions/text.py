"""Text functions on columns.  All of them stay inside whole-stage codegen.

Java regular expressions differ from the POSIX/PCRE engines schedule scripts
are usually written for, so every pattern here is explicit about it:
``(?s)`` lets ``.`` match line breaks, ``\\z`` anchors at the very end (``$``
would also match before a final line break) and ``(?U)`` makes ``\\w`` and
``\\W`` Unicode-aware where words are meant.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trim_ws: space, tab, carriage return, line feed.
# A no-break space is text, not padding, and stays.
TRIM_CHARS = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim spaces, tabs and line breaks from both ends (plain ``trim`` only strips spaces)."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def sentence_case(c) -> Column:
    """First character upper case, all others lower case (not per word)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))


def strip_dashes(c) -> Column:
    """Drop one leading run of white space, dashes, white space when text follows it.

    Only one run goes: ``'- - Foo'`` becomes ``'- Foo'``.
    """
    return F.regexp_replace(_col(c), r"(?s)\A\s*-*\s*(.+)\z", "$1")


def strip_colon(c) -> Column:
    """Drop one trailing colon that has at least one character before it."""
    return F.regexp_replace(_col(c), r"(?s)\A(.+):\z", "$1")


def collapse_ws(c) -> Column:
    """Turn every run of white space (space, tab, line breaks) into one space."""
    return F.regexp_replace(_col(c), r"\s+", " ")


def clean_goods(c) -> Column:
    """Clean a goods description: dashes, colon, sentence case, white space, in that order.

    The order matters: the colon is stripped before white space is collapsed,
    so ``'abc:\\n'`` keeps its colon.
    """
    return collapse_ws(sentence_case(strip_colon(strip_dashes(c))))


def _shift_groups(replacement: str) -> str:
    return re.sub(r"\$(\d+)", lambda m: "$" + str(int(m.group(1)) + 1), replacement)


def sub_first(c, pattern: str, replacement: str, flags: str = "") -> Column:
    """Replace only the first match of ``pattern`` (``regexp_replace`` replaces all).

    The text before the first match is captured lazily as group 1 and put
    back; groups of ``pattern`` are renumbered in ``replacement``.
    ``flags`` are inline regex flags such as ``"i"``.
    """
    return F.regexp_replace(_col(c), f"(?s{flags})\\A(.*?)(?:{pattern})",
                            "$1" + _shift_groups(replacement))


def cap_words(c, strict: bool = False) -> Column:
    """Capitalise each word, splitting at every non-word character (Unicode).

    One trailing empty piece is dropped, as a split at a final separator
    gives none; pieces are joined with single spaces, so ``'live-horses'``
    gives ``'Live Horses'``.  ``strict`` lowers the rest of each word.
    """
    pieces = F.split(_col(c), r"(?U)\W")
    pieces = F.when(F.try_element_at(pieces, F.lit(-1)) == "",
                    F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)

    def cap(w: Column) -> Column:
        rest = w.substr(F.lit(2), F.length(w))
        return F.concat(F.upper(F.substring(w, 1, 1)), F.lower(rest) if strict else rest)

    return F.array_join(F.transform(pieces, cap), " ")


def distinct_words(*texts) -> Column:
    """The distinct runs of letters and digits of all ``texts``, in lower case and sorted; NULL texts have none."""
    runs = F.regexp_extract_all(F.lower(F.concat_ws(" ", *[_col(t) for t in texts])), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(runs))
