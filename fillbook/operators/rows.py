"""Small relational helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a plain scan that has too few partitions to keep half the cores busy. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def conform_to_schema(df: DataFrame, schema: str, **expressions: str) -> DataFrame:
    """Select the columns of ``schema``, cast to its types. ``expressions`` supply SQL for columns not in ``df``."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *(
            f"CAST({expressions.get(f.name, f.name)} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in fields
        )
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, with their row number in ``rank_col``.

    Spark also applies a small rank limit before the shuffle, so a hot key shuffles only ``n`` rows
    per input task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def with_columns_evaluated_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace columns that are expensive to compute, evaluating each once per row.

    With a plain projection, the optimizer inlines an expression into every later filter on it.
    A generator prevents this, because those filters cannot be pushed below it.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    values = F.named_struct(
        *(arg for name, value in columns.items() for arg in (F.lit(name), value))
    )
    return df.select(*passthrough_cols, F.inline(F.array(values)))
