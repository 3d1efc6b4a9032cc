import pytest
from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
                     T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
                     T.StructField("size", T.LongType()), T.StructField("anchor", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts; two of its columns have names that operators use inside."""

    def make(texts, source=lambda k: f"s{k % 3}", lang=lambda k: "en"):
        rows = [(k, t, lang(k), source(k), len(t or ""), k, "x") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS).repartition(3)

    return make


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
