import pytest
from pyspark.sql import types as T

DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("score", T.StringType()), T.StructField("fp", T.StringType()),
])


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, with columns whose names the
    operators use themselves."""

    def make(texts, sources=None):
        sources = sources or ["a"] * len(texts)
        return spark.createDataFrame([(i, t, s, "x", "y") for i, (t, s) in enumerate(zip(texts, sources))], DOCS)

    return make
