"""Parse reply bodies into string records and cast them to typed columns, with one function per feed."""

from collections.abc import Collection, Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.json_text import parse_json_array, quote_json_numbers, list_size
from fillbook.functions.times import utc_date, utc_time_of_day
from fillbook.functions.values import amount, epoch_time, iso_time
from fillbook.markets import DERIVATIVE_TYPES, FILL_FIELDS, SPOT, Market, case_by_market
from fillbook.operators.rows import first_per_key, with_columns_evaluated_once

# JSON path to the record array in each feed's response body.
FEED_RECORD_PATHS = {
    "positions": ("result",),
    "inverse_fills": ("result", "trade_list"),
    "linear_fills": ("result", "data"),
    "closed_pnl": ("result", "data"),
    "spot_fills": ("fills",),
    "accounts": ("accounts",),
}
# The feeds whose records take their contract type from the request.
FEEDS_TYPED_BY_REQUEST = ("positions", "closed_pnl")

LIST_ORDER = ["page", "response_id", "pos"]
RECORD_KEY = ["response_id", "pos"]
RECORD_METADATA_COLUMNS = [*RECORD_KEY, "account_id", "poll_ts", "page"]
POSITION_AMOUNTS = ("size", "position_value", "entry_price")
POSITION_FIELDS = ("symbol", "side", *POSITION_AMOUNTS)

_SPOT_REJECTION_REASON_SQL = """
    CASE WHEN price IS NULL OR size IS NULL OR commission IS NULL THEN 'unreadable_amount'
         WHEN fill_ts IS NULL THEN 'unreadable_time'
         WHEN order_id IS NULL OR product_id IS NULL OR side IS NULL THEN 'missing_field' END
"""


@cache
def has_unknown_contract_type() -> Column:
    """Whether a response's records take their contract type from the request, and it names none we know."""
    is_known = F.coalesce(F.col("contract_type").isin(*DERIVATIVE_TYPES), F.lit(False))
    return F.col("feed").isin(*FEEDS_TYPED_BY_REQUEST) & ~is_known


@cache
def record_list(feed: str, fields: tuple[str, ...] | None = None) -> Column:
    """Parse the records in a reply's ``body``, reading values as strings so quoted and unquoted ones match.

    Each record is a map of all its fields or, if ``fields`` is given, a struct of only those, which parses faster.
    """
    return _parse_records(quote_json_numbers("body"), feed, fields)


def explode_records(
    replies: DataFrame, feed: str, fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Explode a feed's replies into rows of envelope columns, ``pos`` and ``record`` (null for a non-object)."""
    elements = F.posexplode(record_list(feed, fields)).alias("pos", "record")
    return replies.filter(F.col("feed") == feed).select("*", elements).drop("body")


def list_sort_key() -> Column:
    """Encode ``LIST_ORDER`` as a numeric sort key. Unlike a struct, it can be aggregated without sorting the rows."""
    return F.expr(f"page * {2**95}BD + response_id * {2**31}BD + pos")


def extract_fills(
    replies: DataFrame, markets: Collection[Market], *extra_exprs: str
) -> DataFrame:
    """Extract the given markets' fills into one DataFrame with ``FILL_FIELDS`` as strings.

    Each row also has its ``contract_type``, its record metadata, and the reply columns selected by ``extra_exprs``.
    """
    feeds = [market.feed for market in markets]
    parsed = _with_records(
        replies.filter(F.col("feed").isin(feeds)),
        F.lit(True),
        feeds,
        _get_market_fields(markets),
    )
    return explode_fill_records(parsed, F.col("records"), markets, *extra_exprs)


def explode_fill_records(
    responses: DataFrame,
    records: Column,
    markets: Collection[Market],
    *extra_exprs: str,
) -> DataFrame:
    """Explode ``records`` into rows of ``FILL_FIELDS``. The SQL in ``extra_exprs`` may reference ``record``."""
    contract_type_cases = " ".join(
        f"WHEN '{market.feed}' THEN '{market.contract_type}'" for market in markets
    )

    def build_field_expr(name: str) -> str:
        source_fields = {
            market: f"record.{market.field_of[name]}"
            for market in markets
            if name in market.field_of
        }
        return f"{case_by_market(source_fields) if source_fields else 'string(NULL)'} AS {name}"

    return (
        responses.withColumn(
            "contract_type",
            F.expr(f"CASE feed {contract_type_cases} ELSE contract_type END"),
        )
        .select("*", F.posexplode(records).alias("pos", "record"))
        .selectExpr(
            *RECORD_METADATA_COLUMNS,
            "contract_type",
            *map(build_field_expr, FILL_FIELDS),
            *extra_exprs,
        )
    )


def with_trading_records(
    validated: DataFrame, markets: Collection[Market]
) -> DataFrame:
    """Add the fill and position ``records`` needed for journaling to valid responses, unless the column exists.

    Downstream steps then do not need to read or shuffle response bodies.
    """
    if "records" in validated.columns:
        return validated
    feeds = [market.feed for market in markets] + ["positions"] * any(
        market.is_derivative for market in markets
    )
    return _with_records(
        validated,
        F.isnull("fault"),
        feeds,
        (*_get_market_fields(markets), "position_value"),
    )


def position_records(replies: DataFrame) -> DataFrame:
    """Every listed position of a known contract type, flat or not, with undeclared fields in ``extra``."""
    return (
        explode_records(replies.filter(~has_unknown_contract_type()), "positions")
        .selectExpr(
            *RECORD_METADATA_COLUMNS,
            "contract_type",
            *_field_select_exprs(POSITION_FIELDS),
            "record",
        )
        .withColumns(
            {
                **{name: amount(name) for name in POSITION_AMOUNTS},
                "extra": _undeclared_fields(POSITION_FIELDS),
            }
        )
        .drop("record")
    )


def derivative_fill_records(replies: DataFrame, market: Market) -> DataFrame:
    """Parse a derivative market's fills, keeping unparseable values in ``unparsed`` and undeclared fields in ``extra``."""
    fills = _cast_fills(
        explode_records(replies, market.feed),
        market,
        {"exec_ts": epoch_time(market.time)},
    )
    typed_columns = {**{name: name for name in market.amounts}, market.time: "exec_ts"}
    unparsed_entries = ", ".join(
        f"'{field}', if({column} IS NULL, record['{field}'], NULL)"
        for field, column in typed_columns.items()
    )
    return fills.withColumns(
        {
            "exec_date_utc": utc_date("exec_ts"),
            "exec_time_utc": utc_time_of_day("exec_ts"),
            "unparsed": F.expr(
                f"map_filter(map({unparsed_entries}), (field, text) -> text IS NOT NULL)"
            ),
            "extra": _undeclared_fields(market.fields),
        }
    ).drop("record", market.time)


def spot_fill_records(replies: DataFrame) -> DataFrame:
    """Parse spot fills into typed columns. Invalid fills get a rejection ``reason`` and keep their raw ``record``."""
    fills = _cast_fills(
        explode_records(replies, SPOT.feed), SPOT, {"fill_ts": iso_time(SPOT.time)}
    )
    return fills.withColumns(
        {
            "fill_date": utc_date("fill_ts"),
            "fill_time": utc_time_of_day("fill_ts"),
            "extra": _undeclared_fields(SPOT.fields),
            "reason": F.expr(_SPOT_REJECTION_REASON_SQL),
            "record": F.expr(f"if({_SPOT_REJECTION_REASON_SQL} IS NULL, NULL, record)"),
        }
    ).drop(SPOT.time)


def get_rejected_spot_fills(responses: DataFrame) -> DataFrame:
    """Return the ``reason`` and raw ``record`` of each invalid spot fill in :func:`with_trading_records` output."""
    exploded = responses.filter(F.col("feed") == SPOT.feed).select(
        "*", F.posexplode("records").alias("pos", "record")
    )
    fills = _cast_fills(exploded, SPOT, {"fill_ts": iso_time(SPOT.time)})
    record_entries = ", ".join(f"'{name}', record.{name}" for name in SPOT.fields)
    validated_fills = fills.selectExpr(
        *RECORD_METADATA_COLUMNS,
        f"{_SPOT_REJECTION_REASON_SQL} AS reason",
        f"map({record_entries}) AS record",
    )
    return validated_fills.filter("reason IS NOT NULL")


def closed_pnl_records(replies: DataFrame) -> DataFrame:
    """Every listed closed result of a known contract type: the main fields typed, and the whole ``record`` as text."""
    field_exprs = _field_select_exprs(
        ["symbol", "order_id", "side", "closed_size", "pnl"]
    )
    return (
        explode_records(replies.filter(~has_unknown_contract_type()), "closed_pnl")
        .selectExpr(
            *RECORD_METADATA_COLUMNS,
            "contract_type",
            *field_exprs,
            "record['created_at'] AS closed_ts",
            "record",
        )
        .withColumns(
            {
                "closed_size": amount("closed_size"),
                "pnl": amount("pnl"),
                "closed_ts": epoch_time("closed_ts"),
            }
        )
    )


def get_unknown_contract_records(replies: DataFrame, feed: str) -> DataFrame:
    """The records that a feed lists under an unknown contract type, as sent, with that as the ``reason``."""
    unknown_records = explode_records(replies.filter(has_unknown_contract_type()), feed)
    return unknown_records.selectExpr(
        *RECORD_METADATA_COLUMNS, "record", "'unknown_contract_type' AS reason"
    )


def extract_wallet_listings(replies: DataFrame) -> DataFrame:
    """Return one row per page of spot wallets, with the first ``wallet_uuid`` and the number of ``wallets``."""
    listings = with_columns_evaluated_once(
        replies.filter("feed = 'accounts'"), body=record_list("accounts", ("uuid",))
    )
    first_uuid = F.expr("get(body, 0)['uuid'] AS wallet_uuid")
    wallet_count = list_size("body").alias("wallets")
    return listings.select(
        "response_id", "account_id", "poll_ts", "page", first_uuid, wallet_count
    )


def get_primary_wallets(replies: DataFrame) -> DataFrame:
    """Return each account's primary wallet: the first one across all pages of its latest listing."""
    polls = (
        extract_wallet_listings(replies)
        .groupBy("account_id", "poll_ts")
        .agg(
            F.expr(
                "min_by(wallet_uuid, if(wallets > 0, struct(page, response_id), NULL)) AS wallet_uuid"
            ),
            F.sum("wallets").alias("wallets"),
        )
    )
    return first_per_key(polls, ["account_id"], [F.desc("poll_ts")])


def _field_select_exprs(fields: Iterable[str]) -> list[str]:
    return [f"record['{name}'] AS {name}" for name in fields]


def _undeclared_fields(fields: Iterable[str]) -> Column:
    return F.map_filter("record", lambda name, _: ~name.isin(*fields))


def _get_market_fields(markets: Collection[Market]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(field for market in markets for field in market.fields))


def _parse_records(
    body: Column | str, feed: str, fields: tuple[str, ...] | None
) -> Column:
    record_schema = (
        "map<string,string>"
        if fields is None
        else f"struct<{','.join(f'{name}:string' for name in fields)}>"
    )
    if feed == "positions":
        return parse_json_array(
            body, FEED_RECORD_PATHS[feed], f"struct<data:{record_schema}>"
        )["data"]
    return parse_json_array(body, FEED_RECORD_PATHS[feed], record_schema)


def _with_records(
    responses: DataFrame, is_valid: Column, feeds: list[str], fields: tuple[str, ...]
) -> DataFrame:
    """Add parsed ``records``. Numbers are quoted in a separate step to keep that expression out of each feed's parser."""
    quoted = with_columns_evaluated_once(
        responses,
        records=F.when(
            is_valid & F.col("feed").isin(feeds), quote_json_numbers("body")
        ),
    )
    return with_columns_evaluated_once(
        quoted, records=_parse_records_by_feed(tuple(feeds), fields)
    )


@cache
def _parse_records_by_feed(feeds: tuple[str, ...], fields: tuple[str, ...]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("feed") == feed, _parse_records("records", feed, fields))
            for feed in feeds
        )
    )


def _cast_fills(
    records: DataFrame, market: Market, timestamp_columns: Mapping[str, Column]
) -> DataFrame:
    raw_fills = records.selectExpr(
        *RECORD_METADATA_COLUMNS, *_field_select_exprs(market.fields), "record"
    )
    return with_columns_evaluated_once(
        raw_fills,
        **{name: amount(name) for name in market.amounts},
        **timestamp_columns,
    )
