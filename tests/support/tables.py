"""Helpers for building source tables from Python rows. All test data is synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fillbook.sources.schemas import TABLE_SCHEMAS
from fillbook.sources.tables import table_path

START_TIME = datetime(2023, 1, 1, 10, tzinfo=timezone.utc)

_ids = count(1)


def at_minute(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START_TIME`` (2023-01-01 10:00 UTC)."""
    return START_TIME + timedelta(minutes=minutes)


def to_epoch_string(instant: datetime) -> str:
    """Format a timestamp as epoch seconds, as used by the derivatives venue."""
    return f"{instant.timestamp():.6f}".rstrip("0").rstrip(".")


def iso(instant: datetime) -> str:
    """Format a timestamp as ISO 8601, as used by the spot venue."""
    return instant.isoformat().replace("+00:00", "Z")


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with nulls for missing columns. ``schema`` is a DDL string or a source table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [
            r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r))
            for r in rows
        ],
        arrow_schema,
    )


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from Python rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(tables_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table to ``tables_dir``. Tables that are not provided are written empty."""
    tables_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())),
            table_path(str(tables_dir), name),
        )
    return str(tables_dir)


def make_fill(
    minutes: float = 0,
    side: str | None = "Buy",
    quantity: object = 1,
    price: object = 100,
    **overrides: object,
) -> dict:
    """Build a derivative fill compatible with both the inverse and linear table schemas."""
    sequence_id = next(_ids)
    payload = {
        "fill_id": f"f{sequence_id:06d}",
        "order_id": f"o{sequence_id:06d}",
        "cross_seq": sequence_id,
        "symbol": "BTCUSD",
        "side": side,
        "exec_type": "Trade",
        "exec_price": price,
        "exec_qty": quantity,
        "exec_value": 1,
        "exec_fee": 0,
        "closed_size": 0,
        "exec_time": to_epoch_string(at_minute(minutes)),
        "trade_time": to_epoch_string(at_minute(minutes)),
    }
    return _make_raw_fill(payload, minutes, overrides)


def make_spot_fill(
    minutes: float = 0,
    side: str = "BUY",
    size: object = 1,
    price: object = 100,
    **overrides: object,
) -> dict:
    """Build a spot fill."""
    sequence_id = next(_ids)
    payload = {
        "fill_id": f"f{sequence_id:06d}",
        "order_id": f"o{sequence_id:06d}",
        "product_id": "BTC-USD",
        "side": side,
        "price": price,
        "size": size,
        "commission": 0,
        "sequence_timestamp": iso(at_minute(minutes)),
    }
    return _make_raw_fill(payload, minutes, overrides)


def _make_raw_fill(payload: dict, minutes: float, overrides: dict) -> dict:
    row = {"account_id": 1, "landed_ts": at_minute(minutes), **payload, **overrides}
    return {
        name: str(value) if name in payload and value is not None else value
        for name, value in row.items()
    }


def make_response_body(feed: str, records: object) -> dict:
    """Wrap records in the response body structure of the given feed."""
    if feed == "positions":
        return {
            "result": (
                [{"data": record} for record in records]
                if isinstance(records, list)
                else records
            )
        }
    if feed in ("spot_fills", "accounts"):
        return {feed.removeprefix("spot_"): records}
    return {"result": {"trade_list" if feed == "inverse_fills" else "data": records}}


def make_response(
    feed: str, records: object, minutes: float = 0, **envelope: object
) -> dict:
    """Build a successful venue response for the poll at the given minute offset."""
    if isinstance(records, list):
        records = [
            {k: v for k, v in record.items() if k not in ("account_id", "landed_ts")}
            for record in records
        ]
    contract_type = {
        "linear_fills": "usdt_perp",
        "spot_fills": None,
        "accounts": None,
    }.get(feed, "inverse")
    return {
        "response_id": next(_ids),
        "account_id": 1,
        "feed": feed,
        "contract_type": contract_type,
        "poll_ts": at_minute(minutes),
        "page": 1,
        "status": 200,
        "body": json.dumps(make_response_body(feed, records)),
        "landed_ts": at_minute(minutes),
        **envelope,
    }


def make_inverse_poll(
    minutes: float,
    fills: list[dict],
    held: Iterable[str] = ("BTCUSD",),
    **envelope: object,
) -> list[dict]:
    """Build the responses for a poll with the given inverse fills and an open position per symbol in ``held``."""
    positions = [
        {"symbol": symbol, "side": "Buy", "size": 1, "position_value": "0.5"}
        for symbol in held
    ]
    return [
        make_response("positions", positions, minutes, **envelope),
        make_response("inverse_fills", fills, minutes, **envelope),
    ]


def make_journal_property(property_type: str, payload: object) -> dict:
    """Build a journal property of the given type."""
    return {"type": property_type, property_type: payload}


def make_journal_response(
    pages: Mapping[str, dict], minutes: float = 0, **envelope: object
) -> dict:
    """Build a successful journal database response from a mapping of page ID to properties."""
    results = [
        {"id": page_id, "created_time": iso(START_TIME), "properties": props}
        for page_id, props in pages.items()
    ]
    defaults = {
        "response_id": next(_ids),
        "account_id": 1,
        "poll_ts": at_minute(minutes),
        "page": 1,
        "status": 200,
    }
    return {**defaults, "body": json.dumps({"results": results}), **envelope}


def write_landing_file(landing_dir: Path, responses: Iterable[dict | str]) -> Path:
    """Write responses to one JSON Lines file, as a poller would. Strings are written verbatim."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    lines = (
        line if isinstance(line, str) else json.dumps(line, default=iso)
        for line in responses
    )
    path = landing_dir / f"poll-{next(_ids):08d}.json"
    path.write_text("\n".join(lines) + "\n")
    return path


def append_to_table(tables_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a source table as a new Parquet file, simulating an incremental load."""
    path = Path(table_path(str(tables_dir), table_name))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), path / f"load-{next(_ids):08d}.parquet"
    )
