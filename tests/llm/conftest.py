import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def texts(spark: SparkSession):
    """Makes a table of (doc_id, text) with two further columns whose names clash with those
    that some operators use for their own results."""
    def make(rows):
        return spark.createDataFrame(
            [(i, t, "x", 1.0) for i, t in rows], "doc_id long, text string, length string, score double")
    return make
