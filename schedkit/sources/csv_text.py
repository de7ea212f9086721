"""CSV files with a header where every column is text.

Missing values are written as ``NA`` and ``NA`` is read back as missing, while
an empty string stays an empty string (it is written quoted).  Quotes are
escaped by doubling them, and values may hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NA = "NA"


def write_csv_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV (no row-number column) to ``path``, a folder that
    must not exist yet."""
    (df.select([F.col(c).cast("string").alias(c) for c in df.columns])
     .write.mode("errorifexists")
     .option("header", True).option("nullValue", NA).option("emptyValue", '""')
     .option("quote", '"').option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read header CSV with every column as text; ``NA`` becomes NULL, ``""`` stays ``''``."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (spark.read.schema(schema)
            .option("header", True).option("nullValue", NA).option("emptyValue", "")
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", False)
            .csv(path))
