"""Feature encodings and sampling helpers built on MLlib and native expressions."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_hot(df: DataFrame, index_col: str, output_col: str) -> DataFrame:
    """Full-width indicator vector of a 0-based class index (no dropped last level)."""
    return OneHotEncoder(inputCols=[index_col], outputCols=[output_col], dropLast=False).fit(df).transform(df)


def alphabetical_index(df: DataFrame, col: str, output_col: str) -> DataFrame:
    """Codes from 0 in alphabetical order of the values (NULL kept as the text 'nan')."""
    filled = df.withColumn(col, F.coalesce(F.col(col), F.lit("nan")))
    model = StringIndexer(inputCol=col, outputCol=output_col, stringOrderType="alphabetAsc").fit(filled)
    return model.transform(filled).withColumn(output_col, F.col(output_col).cast("int"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """``weight = n / (k * n_class)`` joined back as a weight column (k classes, small)."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_class"))
    n = df.agg(F.count(F.lit(1))).scalar()
    k = per.agg(F.count(F.lit(1))).scalar()
    weights = per.select(label, (n / (k * F.col("_n_class"))).alias("weight"))
    return df.join(F.broadcast(weights), label)
