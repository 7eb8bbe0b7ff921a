"""Extension points for callers' own functions: vectorised scalar functions and
per-batch transforms.  The library's operators themselves use native expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf


def register_add_one(spark: SparkSession, name: str = "addOne"):
    """Register a vectorised ``x + 1`` for use in SQL (``SELECT addOne(age) FROM ...``)."""

    @pandas_udf("long")
    def add_one(x: pd.Series) -> pd.Series:
        return x + 1

    return spark.udf.register(name, add_one)


def mean_udaf():
    """A grouped-aggregate mean as a vectorised function (``groupBy().agg(mean_udaf()(col))``)."""

    @pandas_udf("double")
    def mean(v: pd.Series) -> float:
        return float(v.mean()) if len(v.dropna()) else None

    return mean


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a caller's function to each Arrow batch of each partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)

    return df.mapInPandas(run, schema)
