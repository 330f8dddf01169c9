"""Per-key root finding for functions defined as a sum over the key's rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.operators.joins import join_skewed
from fillbook.operators.ordered import get_block_rows

_CELLS = 32
_PASSES = 4


def find_roots(
    df: DataFrame,
    brackets: DataFrame,
    keys: Sequence[str],
    term: Callable[[Column], Column],
) -> DataFrame:
    """For each key, find a ``root`` x at which the sum of ``term(x)`` over its rows is zero.

    ``brackets`` has one row per key: bounds ``low`` and ``high``, at which the sum has opposite signs, and
    ``terms``, the key's row count. Both inputs are read once per pass, so they should be materialized.

    Each pass evaluates the sum on a grid over the bracket and keeps the first cell where the sign changes.
    After the last pass, the cell is under a millionth of the original bracket and the root is interpolated
    within it. Rows are only ever summed, and hot keys are salted across several tasks.
    """
    num_shards = F.ceil(F.col("terms") / get_block_rows(df.sparkSession))
    brackets = brackets.select(*keys, "low", "high", num_shards.alias("_shards"))
    salt = F.coalesce(F.pmod(F.xxhash64(*df.columns), "_shards"), F.lit(0))
    with_shard_counts = join_skewed(df, brackets.filter("_shards > 1"), keys, "left")
    salted = with_shard_counts.select(*df.columns, salt.alias("_shard"))

    grid_sums = F.array(
        *(F.sum(term(F.expr(f"low + {point} * _step"))) for point in range(_CELLS + 1))
    )
    for _ in range(_PASSES):
        grids = brackets.selectExpr(
            *keys,
            "low",
            f"(high - low) / {_CELLS} AS _step",
            "_shards",
            "explode(sequence(0, _shards - 1)) AS _shard",
        )
        grouped = salted.join(grids, [*keys, "_shard"]).groupBy(
            *keys, "low", "_step", "_shards"
        )
        brackets = _narrow_brackets(grouped.agg(grid_sums.alias("_sums")), keys)

    fraction = "least(greatest(try_divide(_at_low, _at_low - _at_high), 0), 1)"
    return brackets.selectExpr(*keys, f"low + (high - low) * {fraction} AS root")


def _narrow_brackets(grid_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each bracket to its first cell with a sign change, or to the last cell if rounding hides the change."""
    sign_changes = (
        f"transform(slice(_sums, 2, {_CELLS - 1}), s -> sign(s) * sign(_sums[0]) <= 0)"
    )
    cell_index = F.expr(
        f"int(array_position(array_append({sign_changes}, true), true)) - 1"
    )
    return grid_sums.withColumn("_cell", cell_index).selectExpr(
        *keys,
        "_shards",
        "low + _cell * _step AS low",
        "low + (_cell + 1) * _step AS high",
        "_sums[_cell] AS _at_low",
        "_sums[_cell + 1] AS _at_high",
    )
