"""Recover the journal job's state from the actual journal contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.journal.entries import filter_opening_trades_by_coverage
from fillbook.journal.pages import get_latest_reads
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.rows import first_per_key
from fillbook.sources.schemas import TRADE_RECORD_TYPE
from fillbook.sources.tables import FillTables
from fillbook.trading.changes import (
    STATE_KEY,
    record_differs_sql,
    with_state_key_and_record,
)
from fillbook.trading.fills import IS_SPOT


def recover_state(
    validated_responses: DataFrame, fills: FillTables, stored_state: DataFrame
) -> DataFrame:
    """Rebuild the full state from each key's latest opening trade that has a page in the current journal.

    ``status`` compares the result with ``stored_state``: ``same``, ``differs``, ``restored`` (no record was
    stored) or ``not_in_journal`` (the key's record is set to null). Keys of accounts without a complete
    read are left unchanged and marked ``carried``.
    """
    reads = materialize_lookup(get_latest_reads(validated_responses))
    journaled = with_state_key_and_record(
        filter_opening_trades_by_coverage(
            fills, validated_responses, reads, journaled=True
        )
    )
    tiebreakers = [
        F.expr(f"if({IS_SPOT}, NULL, last_fill_id)").desc(),
        F.desc("contract_type"),
        "record.trade_ref",
    ]
    latest_records = first_per_key(
        journaled, STATE_KEY, [F.desc("rank_ts"), *tiebreakers]
    ).select(*STATE_KEY, "record")
    joined = latest_records.join(
        stored_state.selectExpr(*STATE_KEY, "struct(poll_ts, record) AS stored"),
        STATE_KEY,
        "full",
    )
    status = f"""
        CASE WHEN poll_ts IS NULL THEN 'carried' WHEN record IS NULL THEN 'not_in_journal'
             WHEN stored.record IS NULL THEN 'restored' WHEN {record_differs_sql("stored.record")} THEN 'differs'
             ELSE 'same' END AS status
    """
    return join_skewed(joined, reads, ["account_id"], "left").selectExpr(
        *STATE_KEY,
        "coalesce(poll_ts, stored.poll_ts) AS poll_ts",
        f"CAST(if(poll_ts IS NULL, stored.record, record) AS {TRADE_RECORD_TYPE}) AS record",
        status,
    )
