"""Replay archived tables through the jobs that read landed files to rebuild their outputs.

Rows are written to the landing folder unchanged. For streams, they are written in waves ordered by
original arrival time. The generators yield after each wave so that the stream can process it.
"""

from collections.abc import Generator, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.feeds.responses import get_poll_arrival_times, with_arrival_period
from fillbook.operators.rows import ensure_parallelism, union_all
from fillbook.runtime import temporary_folder, run_concurrently
from fillbook.sources.landing import write_to_landing
from fillbook.sources.tables import read_table, table_path

DEFAULT_WAVES = 2


@contextmanager
def landed(responses: DataFrame) -> Iterator[str]:
    """Write all archived responses to a temporary landing folder that is removed on exit."""
    with temporary_folder(responses.sparkSession, "landing") as landing_path:
        write_to_landing(ensure_parallelism(responses), landing_path, compressed=True)
        yield landing_path


def polls_in_waves(
    responses: DataFrame, waves: int = DEFAULT_WAVES
) -> Generator[str, None, None]:
    """Write whole polls ordered by their last response's arrival, yielding the landing path after each wave."""
    boundaries = _compute_wave_boundaries(get_poll_arrival_times(responses), waves)
    landed_micros = F.unix_micros("landed_ts")
    response_wave = F.when(
        landed_micros.isNotNull(),
        sum((landed_micros >= boundary).cast("int") for boundary in boundaries[1:-1]),
    )
    with_wave_df = with_arrival_period(responses, "_wave", response_wave)
    with temporary_folder(responses.sparkSession, "landing") as landing_path:
        for wave in range(waves):
            write_to_landing(
                with_wave_df.filter(F.col("_wave") == wave).drop("_wave"),
                landing_path,
                compressed=True,
            )
            yield landing_path


def tables_in_waves(
    spark: SparkSession,
    base_path: str,
    arrival_columns: Mapping[str, str],
    waves: int = DEFAULT_WAVES,
) -> Generator[str, None, None]:
    """Write tables in waves with shared time boundaries, yielding the landing path after each wave.

    ``arrival_columns`` maps each table name to its arrival timestamp column.
    """
    tables = {name: read_table(spark, base_path, name) for name in arrival_columns}
    boundaries = _compute_wave_boundaries(
        union_all(
            tables[name].selectExpr(f"{column} AS arrival")
            for name, column in arrival_columns.items()
        ),
        waves,
    )
    with temporary_folder(spark, "landing") as landing_path:

        def write_wave(name: str, wave: int) -> None:
            wave_df = tables[name].filter(
                _is_in_wave(arrival_columns[name], boundaries, wave)
            )
            wave_df.write.mode("append").parquet(table_path(landing_path, name))

        for wave in range(waves):
            run_concurrently(
                spark, *(partial(write_wave, name, wave) for name in arrival_columns)
            )
            yield landing_path


def _compute_wave_boundaries(df: DataFrame, waves: int) -> list[int]:
    """Return the epoch microseconds that split the ``arrival`` range into equal intervals, including both ends."""
    min_micros, max_micros = df.selectExpr(
        "min(unix_micros(arrival))", "max(unix_micros(arrival))"
    ).first()
    if min_micros is None:
        return [0] * (waves + 1)
    return [
        min_micros + (max_micros + 1 - min_micros) * wave // waves
        for wave in range(waves + 1)
    ]


def _is_in_wave(arrival_column: str, boundaries: list[int], wave: int) -> Column:
    return F.expr(
        f"{arrival_column} >= timestamp_micros({boundaries[wave]}) AND {arrival_column} < timestamp_micros({boundaries[wave + 1]})"
    )
