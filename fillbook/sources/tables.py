"""Readers for tables stored at ``<base_path>/<name>.parquet``, as either a single file or a directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fillbook.markets import MARKETS, Market
from fillbook.sinks.tables import ACCOUNT_CLUSTERING_OPTIONS, KeyedTable
from fillbook.sources.schemas import MERGE_COLUMNS, TABLE_SCHEMAS

FillTables = dict[Market, DataFrame]

# Spark config key for the path of a merged history to read instead of the stored fills.
HISTORY_PATH_KEY = "spark.fillbook.history"
MARKET_FILL_KEY = ["account_id", "fill_id"]


def table_path(base_path: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{base_path}/{name}.parquet"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a table defined in ``schemas.TABLE_SCHEMAS``. Fills come from the merged history if one is configured."""
    history_path = spark.conf.get(HISTORY_PATH_KEY, None)
    if history_path is None or all(name != market.feed for market in MARKETS):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            table_path(base_path, name)
        )
    merged_table = get_merged_table(spark, history_path, name)
    if not any(merged_table.parts()):
        raise FileNotFoundError(f"there is no merged history in {history_path}")
    return merged_table.read()


def get_merged_table(
    spark: SparkSession, history_path: str, name: str, initial: DataFrame | None = None
) -> KeyedTable:
    """Return the keyed table that holds one market's fills in a merged history."""
    schema = ", ".join([TABLE_SCHEMAS[name], *map(" ".join, MERGE_COLUMNS.items())])
    return KeyedTable(
        spark,
        f"{history_path}/{name}",
        MARKET_FILL_KEY,
        schema,
        initial=initial,
        **ACCOUNT_CLUSTERING_OPTIONS,
    )


def stream_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a table as a stream, picking up new files as they are added to its directory."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(base_path, name)
    )


def read_fills(
    spark: SparkSession, base_path: str, markets: Iterable[Market] = MARKETS
) -> FillTables:
    """Read each market's fill history, with the raw values sent by the venue."""
    return {market: read_table(spark, base_path, market.feed) for market in markets}


def stream_fills(
    spark: SparkSession, base_path: str, markets: Iterable[Market] = MARKETS
) -> FillTables:
    """Read each market's fill history as a stream."""
    return {market: stream_table(spark, base_path, market.feed) for market in markets}
