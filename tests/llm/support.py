"""Synthetic text and small DataFrames for testing the corpus operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fillbook.llm import sql
from tests.support.compare import assert_same_rows, collect_sorted_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = """
    score spans overlap overlap_hits spans_doc_id listed_id class_id size key start end row piece Rank _rank a.b
""".split()


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add the ``CLASHING_COLUMNS``, each with its own name as its value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_kept(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result preserves the input schema and the values of the ``CLASHING_COLUMNS``."""
    assert result_df.dtypes == input_df.dtypes
    assert set(
        collect_sorted_rows(result_df, *(f"`{name}`" for name in CLASHING_COLUMNS))
    ) == {tuple(CLASHING_COLUMNS)}


def words(n: int, seed: object) -> list[str]:
    """Generate ``n`` random words, including non-ASCII and long ones. Different seeds share no word sequences."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices("abcdeéüßñ語", k=rng.randint(3, 11))) for _ in range(n)]


def make_text(n: int, seed: object) -> str:
    """Join the output of :func:`words` with spaces."""
    return " ".join(words(n, seed))


def assert_matches_corpus_sql(
    result_df: DataFrame, query_name: str, corpus_dir: Path
) -> None:
    """Assert that a corpus query's result matches its reference SQL run in DuckDB."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{corpus_dir / table}.parquet'"
            )
        expected = connection.execute(sql.load_query_sql(query_name))
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())
