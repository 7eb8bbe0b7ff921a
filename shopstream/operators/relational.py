"""Row-level and set operators: projection to a record type, routing, conditional
expansion, sampling, partition layout, unions and set differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Name and cast columns to a record type, in its order."""
    return df.to(schema)


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], out: str = "side") -> DataFrame:
    """Tag each row with the name of the first rule it matches (null when none); every row
    stays in the main output."""
    tag = None
    for name, test in rules:
        tag = F.when(test, F.lit(name)) if tag is None else tag.when(test, F.lit(name))
    return df.withColumn(out, tag if tag is not None else F.lit(None).cast("string"))


def conditional_expand(df: DataFrame, rules: Sequence[tuple[Column, Sequence[Column]]], keep: Sequence[str], out: str = "value") -> DataFrame:
    """Zero, one or several output values per row: the values of the first rule whose test
    holds, none when no rule holds."""
    values = None
    for test, cols in rules:
        arr = F.array(*cols)
        values = F.when(test, arr) if values is None else values.when(test, arr)
    values = values.otherwise(F.array().cast("array<string>"))
    return df.select(*keep, F.explode(values).alias(out))


def sample_rows(df: DataFrame, fraction: float, with_replacement: bool = True, seed: int = 42) -> DataFrame:
    """Random sample; with replacement each row appears a Poisson(fraction) number of times."""
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def rebalance(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Spread rows over ``n`` partitions (``shuffle=False`` only merges partitions)."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def partition_by_rule(df: DataFrame, n: int, rule: Column) -> DataFrame:
    """Put each row in the partition that ``rule`` (an integer column) picks, modulo ``n``."""
    return df.repartitionById(n, F.pmod(rule, F.lit(n)).cast("int"))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition: a quick skew report."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count("*").alias("rows"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Rows of every input, duplicates kept, matched by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_mapped(sides: Sequence[tuple[str, DataFrame, dict[str, Column]]], tag: str = "kind") -> DataFrame:
    """Merge inputs of different shapes: each is mapped to one set of columns and tagged."""
    mapped = [df.select(F.lit(name).alias(tag), *[c.alias(n) for n, c in cols.items()]) for name, df, cols in sides]
    return union_all(*mapped)


def intersect(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows found in both."""
    return left.intersect(right)


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows with no equal row on the right (nulls equal), left duplicates kept."""
    cond = None
    for c in left.columns:
        t = left[c].eqNullSafe(right[c])
        cond = t if cond is None else cond & t
    return left.join(right, cond, "left_anti")


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.dropDuplicates(list(cols)) if cols else df.distinct()
