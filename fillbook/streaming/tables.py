"""Streaming jobs that process new files as they are loaded into the stored tables."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillbook.functions.times import DAY, HOUR, MINUTE, to_micros, period_number
from fillbook.functions.values import PRODUCT_TYPE
from fillbook.markets import DERIVATIVES, INVERSE, MARKETS
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.rows import union_all
from fillbook.runtime import materialize, materialize_and_aggregate, run_concurrently
from fillbook.sinks.tables import (
    ACCOUNT_CLUSTERING_OPTIONS,
    AppendTable,
    KeyedTable,
    TableFilter,
    build_account_filter,
)
from fillbook.sources.tables import stream_fills, stream_table
from fillbook.streaming.copies import deduplicate_stream
from fillbook.streaming.runner import POLL_INTERVAL, start
from fillbook.trading.fills import FILL_KEY, executions_with_copies, union_raw_fills
from fillbook.trading.positions import (
    POSITION_CHANGES_SCHEMA,
    POSITION_KEY,
    get_latest_position_changes,
    detect_position_changes,
)
from fillbook.trading.results import ORDER_KEY, with_first_closed_pnl
from fillbook.trading.trades import (
    ACCOUNT_KEY,
    TRADE_KEY,
    price_trades,
    select_trade_fills,
    aggregate_trade_totals,
)

_BATCHES_PER_DAY = DAY // POLL_INTERVAL


class TableStream:
    """Base class for streams over stored tables. ``arrival`` maps each source table to its arrival time column."""

    arrival: dict[str, str]
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self._checkpoint = f"{output}/checkpoint"

    def start(
        self, base_path: str, every: timedelta | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the query. If ``every`` is None, it stops after processing all available data."""
        return start(
            self.rows(base_path), self.take, self._checkpoint, every, self.output_mode
        )

    def rows(self, base_path: str) -> DataFrame:
        """Build the job's streaming DataFrame."""
        raise NotImplementedError

    def take(self, batch_df: DataFrame, batch: int) -> None:
        """Process and write one micro-batch. Implementations must be idempotent."""
        raise NotImplementedError


class PositionChangeStream(TableStream):
    """Appends a row to ``changes`` whenever a position is entered, resized, reversed or exited.

    A snapshot is ignored unless it is newer than all of its account's snapshots in earlier batches,
    so repeated loads have no effect.
    """

    arrival = {"position_snapshots": "poll_ts"}

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.changes = AppendTable(spark, f"{output}/changes", POSITION_CHANGES_SCHEMA)
        self._standing = KeyedTable(
            spark,
            f"{output}/state/positions",
            POSITION_KEY,
            POSITION_CHANGES_SCHEMA,
            **ACCOUNT_CLUSTERING_OPTIONS,
        )
        last_seen_schema = "account_id bigint, seen_ts timestamp"
        self._seen = KeyedTable(
            spark,
            f"{output}/state/accounts",
            ACCOUNT_KEY,
            last_seen_schema,
            **ACCOUNT_CLUSTERING_OPTIONS,
        )

    def rows(self, base_path: str) -> DataFrame:
        return stream_table(self.spark, base_path, "position_snapshots")

    def take(self, batch_df: DataFrame, batch: int) -> None:
        account_filter = build_account_filter(batch_df)
        with_last_seen_df = join_skewed(
            batch_df, self._seen.read(batch, account_filter), ACCOUNT_KEY, "left"
        )
        snapshots_df = materialize(
            with_last_seen_df.filter("seen_ts IS NULL OR poll_ts > seen_ts").drop(
                "seen_ts"
            )
        )
        written_parts = self.changes.append(
            detect_position_changes(
                snapshots_df, self._standing.read(batch, account_filter)
            ),
            batch,
        )
        run_concurrently(
            self.spark,
            lambda: self._standing.upsert(
                get_latest_position_changes(self.changes.read_parts(written_parts)),
                batch,
            ),
            lambda: self._seen.upsert(
                snapshots_df.groupBy(*ACCOUNT_KEY).agg(
                    F.max("poll_ts").alias("seen_ts")
                ),
                batch,
            ),
        )


class InverseTradeStream(TableStream):
    """Maintains ``trades`` as a running aggregate of all inverse fills.

    A fill or its duplicate may arrive at any time, so there is no watermark. The state store holds every
    fill key and every trade's totals, and each batch updates only the entries for its own fills.
    """

    arrival = {INVERSE.feed: "landed_ts"}
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.trades = KeyedTable(
            spark,
            f"{output}/trades",
            [*ACCOUNT_KEY, *TRADE_KEY],
            merge_after=_BATCHES_PER_DAY,
        )

    def rows(self, base_path: str) -> DataFrame:
        fills_df = select_trade_fills(
            union_raw_fills(stream_fills(self.spark, base_path, [INVERSE]))
        )
        updated_ts = F.max("landed_ts").alias("updated_ts")
        return price_trades(
            aggregate_trade_totals(
                deduplicate_stream(fills_df, ["account_id", "fill_id"]),
                also=[updated_ts],
            )
        )

    def take(self, batch_df: DataFrame, batch: int) -> None:
        self.trades.upsert(materialize(batch_df), batch)


class VolumeWindowStream(TableStream):
    """Maintains sliding-window volume per coin in ``windows`` and appends late-arriving fills to ``late``.

    Lateness is evaluated per fill. An event-time watermark would make totals depend on batch boundaries
    and let one future-dated fill cause all others to be dropped. There is no watermark on ``landed_ts``
    either: a load may arrive days late, so every fill key is retained in state.
    """

    arrival = {market.feed: "landed_ts" for market in MARKETS}

    _WINDOW = ["coin", "window_start"]
    _TOTALS = {
        "executions": "bigint",
        "buy_usd": PRODUCT_TYPE,
        "sell_usd": PRODUCT_TYPE,
        "liquidations": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length: timedelta = HOUR,
        slide: timedelta = 15 * MINUTE,
        late_after: timedelta = HOUR,
    ) -> None:
        if length % slide:
            raise ValueError("a window must be a whole number of slides long")
        super().__init__(spark, output)
        totals_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self._TOTALS.items()
        )
        schema = f"coin string, window_start timestamp, {totals_schema}"
        self.windows = KeyedTable(
            spark, f"{output}/windows", self._WINDOW, schema, cluster_by="window_start"
        )
        self.late = AppendTable(spark, f"{output}/late")
        self._length = length
        self._slide = slide
        self._late_after = late_after

    def rows(self, base_path: str) -> DataFrame:
        fills_by_market = stream_fills(self.spark, base_path)
        executions_df = executions_with_copies(
            fills_by_market,
            "coin",
            "is_buy",
            "dollar_value",
            "liquidation",
            "fill_ts",
            "landed_ts",
        )
        return deduplicate_stream(executions_df, FILL_KEY)

    def take(self, batch_df: DataFrame, batch: int) -> None:
        is_late = F.unix_micros("landed_ts") - F.unix_micros("fill_ts") > to_micros(
            self._late_after
        )
        executions_df, min_fill_micros = materialize_and_aggregate(
            batch_df, F.min(F.when(~is_late, F.unix_micros("fill_ts")))
        )
        in_affected_range = F.col("window_start") > F.timestamp_micros(
            F.lit(min_fill_micros - to_micros(self._length))
        )
        totals_df = self._new_totals(
            executions_df.filter(~is_late),
            self.windows.read(before=batch).filter(in_affected_range),
        )
        run_concurrently(
            self.spark,
            lambda: self.late.append(executions_df.filter(is_late), batch),
            lambda: self.windows.upsert(totals_df, batch),
        )

    def _new_totals(
        self, executions_df: DataFrame, stored_totals_df: DataFrame
    ) -> DataFrame:
        """Return updated totals for affected windows, pre-aggregating fills per slide before exploding into windows."""
        slide_totals_df = executions_df.groupBy(
            "coin", period_number("fill_ts", self._slide).alias("slide")
        ).agg(
            F.count("*").alias("executions"),
            F.expr("sum(if(is_buy, dollar_value, 0)) AS buy_usd"),
            F.expr("sum(if(is_buy, 0, dollar_value)) AS sell_usd"),
            F.count_if("liquidation").alias("liquidations"),
        )
        increments_df = (
            slide_totals_df.withColumn(
                "first",
                F.expr(
                    f"explode(sequence(slide - {self._length // self._slide - 1}, slide))"
                ),
            )
            .withColumn(
                "window_start",
                F.timestamp_micros(F.col("first") * to_micros(self._slide)),
            )
            .select(*self._WINDOW, *self._TOTALS, F.lit(True).alias("touched"))
        )
        sum_exprs = [
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in self._TOTALS.items()
        ]
        grouped_by_window = union_all([increments_df, stored_totals_df]).groupBy(
            *self._WINDOW
        )
        return (
            grouped_by_window.agg(*sum_exprs, F.bool_or("touched").alias("touched"))
            .filter("touched")
            .drop("touched")
        )


class ExitResultStream(TableStream):
    """Maintains ``exits``: each closing fill with the first closed PnL record to follow within the time limit, if any.

    A stream-stream join would have to drop late fills. Instead, both sides are stored, and each batch
    rejoins only the affected orders, restricted to the days around its own rows.
    """

    arrival = {
        **{market.feed: "landed_ts" for market in DERIVATIVES},
        "closed_pnl": "closed_ts",
    }

    _FILL = [*FILL_KEY, "symbol", "order_id", "fill_ts", "epoch_day"]
    _RESULT = ["pnl_id", *ORDER_KEY, "closed_ts", "pnl", "epoch_day"]

    def __init__(
        self, spark: SparkSession, output: str, within: timedelta = 30 * MINUTE
    ) -> None:
        super().__init__(spark, output)
        table_options = {"merge_after": _BATCHES_PER_DAY, "cluster_by": "epoch_day"}
        self.exits = KeyedTable(spark, f"{output}/exits", FILL_KEY, **table_options)
        self._results = KeyedTable(
            spark, f"{output}/state/results", ["pnl_id"], **table_options
        )
        self._within = within

    def rows(self, base_path: str) -> DataFrame:
        fills_by_market = stream_fills(self.spark, base_path, DERIVATIVES)
        executions_df = executions_with_copies(
            fills_by_market, "instrument", "order_id", "closed_size", "fill_ts"
        )
        closing_fills_df = executions_df.filter("closed_size > 0").withColumnRenamed(
            "instrument", "symbol"
        )
        pnl_df = stream_table(self.spark, base_path, "closed_pnl").filter(
            "order_id IS NOT NULL"
        )
        return union_all(
            [
                closing_fills_df.withColumn(
                    "epoch_day", period_number("fill_ts", DAY)
                ).select(*self._FILL),
                pnl_df.withColumn("epoch_day", period_number("closed_ts", DAY)).select(
                    *self._RESULT
                ),
            ]
        )

    def take(self, batch_df: DataFrame, batch: int) -> None:
        incoming_df = materialize(batch_df.distinct())
        fills_df = incoming_df.filter("pnl_id IS NULL").select(*self._FILL)
        pnl_df = new_pnl_df = incoming_df.filter("pnl_id IS NOT NULL").select(
            *self._RESULT
        )
        if batch > 0:
            stored_fills_df, stored_pnl_df = self._stored_around(incoming_df, batch)
            fills_df, pnl_df = fills_df.unionByName(
                stored_fills_df
            ).distinct(), pnl_df.unionByName(stored_pnl_df)
        run_concurrently(
            self.spark,
            lambda: self.exits.upsert(
                with_first_closed_pnl(fills_df, pnl_df, self._within), batch
            ),
            lambda: self._results.upsert(new_pnl_df, batch),
        )

    def _stored_around(
        self, incoming_df: DataFrame, batch: int
    ) -> tuple[DataFrame, DataFrame]:
        """Read stored fills that may match incoming PnL, and stored PnL that may match those or incoming fills."""
        order_keys_df, epoch_days = run_concurrently(
            self.spark,
            lambda: materialize_lookup(incoming_df.select(*ORDER_KEY).distinct()),
            lambda: incoming_df.agg(F.collect_set("epoch_day")).first()[0],
        )

        def build_order_filter(days_before: int, days_after: int) -> TableFilter:
            days_to_read = sorted(
                {
                    day + offset
                    for day in epoch_days
                    for offset in range(-days_before, days_after + 1)
                }
            )
            day_predicate = F.col("epoch_day").isin(days_to_read)
            return lambda stored_df: join_skewed(
                stored_df.filter(day_predicate), order_keys_df, ORDER_KEY, "left_semi"
            )

        tolerance_days = math.ceil(self._within / DAY)
        fills_df = self.exits.read(batch, build_order_filter(tolerance_days, 0)).select(
            *self._FILL
        )
        return fills_df, self._results.read(
            batch, build_order_filter(tolerance_days, tolerance_days)
        )
