"""Column-set operators: drop columns by name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def drop_matching(df: DataFrame, pattern: str, ignore_case: bool = True) -> DataFrame:
    """Drop every column whose name matches ``pattern`` (searched from the start)."""
    flags = re.IGNORECASE if ignore_case else 0
    return df.drop(*[c for c in df.columns if re.match(pattern, c, flags)])
