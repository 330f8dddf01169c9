"""Helpers for controlling and inspecting Spark query plans."""

from pyspark.sql import DataFrame

from fillbook.operators.joins import BROADCAST_BYTES_CONF
from fillbook.operators.ordered import BLOCK_ROWS_CONF

# Force the large-input code paths on small test data: split groups into blocks and disable lookup broadcasts.
LARGE_INPUT_SETTINGS = {BLOCK_ROWS_CONF: "5", BROADCAST_BYTES_CONF: "0"}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
