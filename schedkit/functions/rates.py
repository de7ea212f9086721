"""Duty rates as schedules write them: ``Free``, ``5%``, ``$2/kg`` or ``5% or $2/kg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
_SHARE = rf"{_NUMBER}\s*%"
# A unit is any text that cannot be the start of another part.
_AMOUNT = rf"\$\s*{_NUMBER}\s*/\s*([^\s$%/](?:[^$%/]*?[^\s$%/])?)"
_FORMS = {  # the pattern of each form, and which of its groups hold percent, amount and unit
    r"free": (None, None, None),
    _SHARE: (1, None, None),
    _AMOUNT: (None, 1, 2),
    rf"{_SHARE}\s*or\s*{_AMOUNT}": (1, 2, 3),
    rf"{_AMOUNT}\s*or\s*{_SHARE}": (3, 1, 2),
}


def rate_parts(rate: Column) -> Column:
    """percent, per_unit, unit and readable of a rate.

    ``Free`` is a percent of 0.  Case and white space around parts do not matter.  Any other text is not readable and has no
    parts; a NULL or blank rate has all four NULL.
    """
    percent, per_unit, unit, readable = ([] for _ in range(4))
    for form, groups in _FORMS.items():
        pattern = rf"(?i)\A\s*{form}\s*\z"
        fits = rate.rlike(pattern)
        found = [F.regexp_extract(rate, pattern, g) if g else F.lit(None).cast("string") for g in groups]
        share = F.lit("0") if form == "free" else found[0]
        for column, value in ((percent, share), (per_unit, found[1]), (unit, found[2]), (readable, F.lit(True))):
            column.append(F.when(fits, value))
    blank = F.coalesce(rate.rlike(r"\A\s*\z"), F.lit(True))
    return F.struct(F.coalesce(*percent).cast("double").alias("percent"), F.coalesce(*per_unit).cast("double").alias("per_unit"),
                    F.coalesce(*unit).alias("unit"), F.when(~blank, F.coalesce(*readable, F.lit(False))).alias("readable"))


def duty(rate: Column, parts: Column, value: Column, quantity: Column) -> Column:
    """What is owed on goods of a value and quantity: the larger of the share and the amount.

    ``parts`` are those of ``rate``.  NULL if the rate is not readable, or if a value or quantity that it needs is
    NULL; free goods need neither.
    """
    share, amount = parts["percent"] / 100 * value, parts["per_unit"] * quantity
    both = F.when(share.isNotNull() & amount.isNotNull(), F.greatest(share, amount))
    return (F.when(rate.rlike(r"(?i)\A\s*free\s*\z"), F.lit(0.0))
            .when(parts["percent"].isNull(), amount)
            .when(parts["per_unit"].isNotNull(), both).otherwise(share))
