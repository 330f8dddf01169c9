"""Generate small edge-case tables with ties, key collisions, boundary values and malformed records.

All data, including the corrupted text, is synthetic.
"""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

from fillbook.markets import INVERSE, LINEAR, MARKETS, SPOT, Market
from tests.support.tables import (
    make_response_body,
    to_epoch_string,
    iso,
    make_journal_property,
    write_tables,
)

# Generated timestamps span both a day boundary and a month boundary.
_MIDNIGHT = datetime(2023, 3, 1, tzinfo=timezone.utc)
_ACCOUNTS = (1, 1, 1, 2, 3, -4, 2**40)
# The unsuffixed symbol appears in both derivative markets so that they share a state key.
_INSTRUMENTS = {
    INVERSE: ("ZORVUSD", "ZORVUSD", "QUAMUSD", "ZORV"),
    LINEAR: ("ZORVUSDT", "ZORVUSDT", 'Ü"\\USDT', "ZORV"),
    SPOT: ("ZORV-USD", "ZORV-USD", "QUAM-USD", "-USD", "ZORV"),
}
_EDGE_CASE_AMOUNTS = (
    None,
    "",
    "NaN",
    "1,250.5",
    "0",
    "-1",
    "1e10",
    ".5",
    "5.",
    "0x10",
    " 2 ",
    "+6.1e-05",
    "0.000000005",
    "١",
    "1\n",
)
_EDGE_CASE_EPOCHS = (
    None,
    "",
    "-1",
    "0",
    "1677628800000",
    "1.6776288e9",
    "4102444800.1234567",
    "soon",
)
_EDGE_CASE_ISO_TIMES = (
    None,
    "2023-02-30T00:00:00Z",
    "2023-03-01T24:00:00Z",
    "2023-03-01T00:00:60Z",
    "2023-03-01 00:00:00Z",
    "2023-03-01T00:00:00",
    "2023-03-01T00:00:00.Z",
    "2023-02-28T23:59:59.999999999Z",
    "1969-12-31T23:59:59.5Z",
)
_MALFORMED_BODIES = (
    None,
    "",
    " ",
    "<html>busy</html>",
    '{"result": [',
    "[]",
    "null",
    "{} {}",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
)
_EDGE_CASE_RECORD_LISTS = (None, [], {}, "none", 7)
_INVALID_RECORDS = (None, 5, "text", "", [], [1], {}, True)


def write_edge_case_tables(tables_dir: Path, seed: int) -> str:
    """Write edge-case data for every source table. Output is deterministic for a given seed."""
    gen = _EdgeCaseGenerator(seed)
    fills = {
        market.feed: gen.with_copies([gen.stored_fill(market, n) for n in range(260)])
        for market in MARKETS
    }
    return write_tables(
        tables_dir,
        **fills,
        poll_responses=gen.with_copies([row for i in range(70) for row in gen.poll(i)]),
        position_snapshots=gen.with_copies(
            [row for i in range(60) for row in gen.snapshot(i)]
        ),
        closed_pnl=gen.with_copies([gen.result(i) for i in range(220)]),
        last_logged=gen.state(),
        journal_responses=gen.with_copies(
            [row for i in range(22) for row in gen.read(i)]
        ),
        journal_patches=gen.with_copies([gen.patch(i) for i in range(150)]),
        trader_accounts=[
            {"account_id": 1, "database_id": 'db-"1"'},
            {"account_id": 2},
            {"account_id": 3, "database_id": ""},
        ],
    )


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self._response_ids = iter(self.sample(range(5000), 5000))
        self._fill_numbers = count(1000)
        self._listed: dict[tuple, list] = {}
        self._journals: dict[int, dict] = {}

    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.06
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def instant(self) -> datetime:
        jitter = timedelta(microseconds=self.mostly(0, (1, -1, 500_000), 0.25))
        days = self.mostly(0, (-9, -1, 1, 2), 0.2)
        return (
            _MIDNIGHT + timedelta(days=days, minutes=5 * self.randint(-18, 18)) + jitter
        )

    def amount(self, *typical_values: str) -> str | None:
        return self.mostly(self.choice(typical_values), _EDGE_CASE_AMOUNTS)

    def sent_fill(self, market: Market, index: int) -> dict:
        ts = self.instant()
        raw_ts, edge_case_times = (
            (to_epoch_string(ts), _EDGE_CASE_EPOCHS)
            if market.is_derivative
            else (iso(ts), _EDGE_CASE_ISO_TIMES)
        )
        values = {
            "fill_id": f"{self.choice('aBé😀ｚ')}{index}" if index % 3 else f"f{index}",
            "order_id": self.mostly(f"o{self.randrange(6)}", (None, "")),
            "cross_seq": self.mostly(str(2**63 + self.randrange(25)), (None,)),
            "side": self.mostly(
                self.choice((market.buy, market.sell)), (None, "buy", "Sell ", "")
            ),
            "exec_type": self.mostly(
                "Trade", ("Funding", "Funding", "Liquidation", "trade", None), 0.2
            ),
            "exec_value": self.amount("1", "0.5", "0", "3"),
            "closed_size": self.amount("0", "0", "0.00000000", "1", "0.5"),
            market.instrument: self.choice(_INSTRUMENTS[market]),
            market.price: self.amount(
                "100", "1.000005", "0.015625", "100.123455", "99.99999999", "7"
            ),
            market.quantity: self.amount("1", "1", "2", "3", "0.1", "0.2", "0.3"),
            market.fee: self.amount("0.01", "-0.002", "0"),
            market.time: self.mostly(raw_ts, edge_case_times),
        }
        return {name: values[name] for name in market.fields}

    def stored_fill(self, market: Market, index: int) -> dict:
        return {
            "account_id": self.choice(_ACCOUNTS),
            "landed_ts": self.instant(),
            **self.sent_fill(market, index),
        }

    def as_listed(self, record: dict) -> object:
        """Randomly unquote numbers, omit null fields and add fields that are not in the schema."""
        payload = {}
        for name, text in record.items():
            is_numeric = (
                text
                and text.isascii()
                and text.replace(".", "", 1).isdigit()
                and text.strip(".") == text
            )
            if text is not None or self.random() < 0.5:
                payload[name] = (
                    json.loads(text)
                    if is_numeric and len(text) != 18 and self.random() < 0.5
                    else text
                )
        extra_fields = self.mostly(
            {}, ({"venue note": None}, {"Side": "x", "tier": {"a": [1]}}), 0.15
        )
        return self.mostly(payload | extra_fields, _INVALID_RECORDS, 0.02)

    def attempts(self, envelope: dict, body: dict) -> list[dict]:
        """Generate the responses to one request: usually a success, sometimes a failure, both, or a stale retry."""
        success = {
            "status": 200,
            "body": json.dumps(
                body, ensure_ascii=self.random() < 0.5, indent=self.mostly(None, (1,))
            ),
        }
        failure = self.choice(
            (
                {**success, "status": self.choice((500, None))},
                {**success, "body": self.choice(_MALFORMED_BODIES)},
            )
        )
        outcomes = self.mostly(
            [success],
            (
                [failure],
                [failure, success],
                [failure, success],
                [success, {**success, "body": "{}"}],
            ),
            0.12,
        )
        return [
            {**envelope, **outcome, "response_id": next(self._response_ids)}
            for outcome in outcomes
        ]

    def position(self, market: Market) -> dict:
        return {
            "symbol": self.mostly(self.choice(_INSTRUMENTS[market]), (None,)),
            "side": self.choice(("Buy", "Buy", "Buy", "Sell", "None", None)),
            "size": self.amount("1", "1.0", "2"),
            "position_value": self.amount("5", "0.5", "12", "0.00000000"),
            "entry_price": self.amount("100", "7"),
        }

    def recent_fills(self, account_id: int, market: Market) -> list:
        """Return the fills for a poll, occasionally inserting, replacing or revising one since the last poll."""
        fills = self._listed.setdefault(
            (account_id, market), [self.sent_fill(market, 3 * n) for n in range(9)]
        )
        if self.random() < 0.4:
            fills.insert(
                0,
                {
                    **self.choice(fills),
                    "fill_id": self.mostly(
                        f"f{next(self._fill_numbers)}", (None,), 0.2
                    ),
                },
            )
        if self.random() < 0.3:
            fills[self.randrange(len(fills))] = self.sent_fill(
                market, next(self._fill_numbers)
            )
        if self.random() < 0.2:
            self.choice(fills)[
                self.choice((market.fee, market.fee, market.instrument))
            ] = self.choice(("0.03", None))
        return [self.as_listed(fill) for fill in fills]

    def poll(self, poll_index: int) -> list[dict]:
        account_id = self.choice(_ACCOUNTS)
        poll_ts = _MIDNIGHT + timedelta(
            minutes=2.5 * poll_index, microseconds=self.mostly(0, (1,), 0.2)
        )
        feed_records = []
        for market in self.choice(([INVERSE, LINEAR], [SPOT], MARKETS)):
            feed_records.append(
                (
                    market.feed,
                    market.contract_type,
                    self.recent_fills(account_id, market),
                )
            )
            if market.is_derivative:
                requested_type = self.mostly(
                    market.contract_type, (None, "options", "spot")
                )
                closed_pnl = [
                    {
                        **self.position(market),
                        "pnl": self.amount("-1.5"),
                        "created_at": to_epoch_string(self.instant()),
                    }
                    for _ in "ab"
                ]
                feed_records.append(
                    (
                        "positions",
                        requested_type,
                        [self.as_listed(self.position(market)) for _ in range(5)],
                    )
                )
                feed_records.append(
                    (
                        "closed_pnl",
                        requested_type,
                        [self.as_listed(record) for record in closed_pnl],
                    )
                )
            else:
                wallets = [
                    self.as_listed({"uuid": self.mostly(f"w{n}", (None,), 0.3)})
                    for n in range(self.randrange(4))
                ]
                feed_records.append(
                    (self.mostly("accounts", ("candles",), 0.1), None, wallets)
                )

        rows = []
        delay = self.mostly(0, (10, 25, 60), 0.3)
        for feed, contract_type, records in feed_records:
            split = self.randrange(len(records) + 1)
            for page, page_records in enumerate(
                [records[:split], records[self.mostly(split, (max(split - 1, 0),)) :]],
                start=1,
            ):
                envelope = {
                    "account_id": account_id,
                    "poll_ts": poll_ts,
                    "feed": feed,
                    "contract_type": contract_type,
                }
                envelope |= {
                    "page": page,
                    "landed_ts": poll_ts + timedelta(minutes=self.choice((0, delay))),
                }
                rows += self.attempts(
                    envelope,
                    make_response_body(
                        feed, self.mostly(page_records, _EDGE_CASE_RECORD_LISTS, 0.04)
                    ),
                )
        return rows

    def snapshot(self, poll_index: int) -> list[dict]:
        poll_key = {
            "account_id": self.choice(_ACCOUNTS),
            "poll_ts": _MIDNIGHT + timedelta(minutes=5 * (poll_index - 25)),
        }
        return [
            {
                **poll_key,
                "contract_type": contract_type,
                "pos": pos,
                **self.position(market),
            }
            for market in MARKETS
            for contract_type in [market.contract_type]
            for pos in range(self.randrange(5 if market.is_derivative else 2))
        ]

    def result(self, index: int) -> dict:
        def sample_decimal(*typical_values: str) -> Decimal | None:
            return self.mostly(Decimal(self.choice(typical_values)), (None, Decimal(0)))

        market = self.mostly(self.choice((INVERSE, LINEAR)), (SPOT,))
        return {
            "pnl_id": index * 7919 % 1009 - 50,
            "account_id": self.mostly(self.choice(_ACCOUNTS), range(10, 30), 0.15),
            "contract_type": market.contract_type,
            "symbol": self.choice(_INSTRUMENTS[market]),
            "order_id": self.mostly(f"o{self.randrange(7)}", (None,)),
            "side": self.mostly(self.choice(("Buy", "Sell")), (None, "sell")),
            "closed_size": sample_decimal("1", "0.5"),
            "avg_entry_price": sample_decimal("1", "1.1", "2"),
            "avg_exit_price": sample_decimal("1", "1.1", "2"),
            "pnl": sample_decimal("1", "-1", "0.1", "-0.3", "0.00000001"),
            "leverage": self.choice((1, 10, 0, None)),
            "closed_ts": self.instant(),
        }

    def state(self) -> list[dict]:
        keys = sorted(
            {
                market.state_prefix + name
                for market, names in _INSTRUMENTS.items()
                for name in names
            }
        )
        return [
            {
                "account_id": account_id,
                "state_key": key,
                "poll_ts": _MIDNIGHT + timedelta(minutes=2.5 * self.randint(-10, 30)),
                "record": self.choice(
                    (None, {"trade_ref": "old"}, {"side": "Buy", "price": 100.0})
                ),
            }
            for account_id in (1, 2, 9)
            for key in self.sample(keys, 5)
        ]

    def properties(self) -> dict:
        def make_select(*names: str) -> dict:
            return make_journal_property("select", {"name": self.choice(names)})

        def make_date() -> dict:
            return make_journal_property(
                "date",
                {"start": iso(self.instant())[: self.choice((10, 19, 19, 19, 30))]},
            )

        formula_result = self.choice(
            (
                ("number", 2.5),
                ("string", "{}"),
                ("boolean", False),
                ("date", {"z": [1, "é"], "a": None}),
            )
        )
        base_properties = {
            "Name": make_journal_property(
                "title",
                [
                    {"text": {"content": text}}
                    for text in self.sample(["trade", "x"], self.randrange(3))
                ],
            ),
            "Asset": make_select("ZORVUSD", "ZORVUSD", "ZORV-USD", "ZORV", "NONE"),
            "Side": make_select("Long", "Long", "Short", "long"),
            "Exchange": make_select("Bybit"),
            "Setup": make_select("breakout", "pullback"),
            "Entry Price": make_journal_property(
                "number", self.choice((100, 100.0, 0, 1e-7))
            ),
            "Exit Price": make_journal_property(
                "number", self.choice((110.5, 100, 90))
            ),
            "Entry Date": self.mostly(
                make_date(),
                (make_journal_property("date", {"start": "2023-03-01T00:00:00"}),),
                0.5,
            ),
            "Exit Date": make_date(),
            "Tags": make_journal_property(
                "multi_select",
                [
                    {"name": self.choice(("a", "A", "b", None))}
                    for _ in range(self.randrange(4))
                ],
            ),
            "Notes": make_journal_property(
                "string",
                self.choice(("Broke out", " broke OUT ", "pulled back", "", "?")),
            ),
            self.choice(("notes", "a.b `c`", "", "Reviewed")): make_journal_property(
                "checkbox", self.random() < 0.5
            ),
            "Score": make_journal_property(
                "formula", make_journal_property(*formula_result)
            ),
        }
        return {
            name: self.spoiled(value)
            for name, value in self.sample(
                list(base_properties.items()), len(base_properties) - self.randrange(2)
            )
        }

    def spoiled(self, value: dict) -> object:
        property_type = value["type"]
        payload = self.choice(
            (None, "5", 5, True, [], {}, [3], {"name": 1, "start": 2})
        )
        edge_cases = (
            make_journal_property(property_type, payload),
            make_journal_property(property_type, payload),
            {property_type: value[property_type]},
            {"type": property_type},
            make_journal_property("url", "x"),
            {},
            None,
            3,
        )
        return self.mostly(value, edge_cases, 0.1)

    def read(self, poll_index: int) -> list[dict]:
        account_id = self.choice(_ACCOUNTS)
        pages = self._journals.setdefault(
            account_id, {f"p{n}": self.properties() for n in range(30)}
        )
        pages.pop(self.choice(list(pages)))
        pages[f"new{poll_index}"] = pages[self.choice(list(pages))]
        edited_id = self.choice(list(pages))
        pages[edited_id] = pages[edited_id] | dict(
            self.sample(list(self.properties().items()), 3)
        )
        records = [
            {
                "id": self.mostly(page_id, (None, "p1"), 0.03),
                "created_time": self.mostly(iso(self.instant()), _EDGE_CASE_ISO_TIMES),
            }
            | self.mostly(
                {"properties": properties},
                ({}, {"properties": None}, {"properties": [1]}),
                0.02,
            )
            for page_id, properties in pages.items()
        ]
        records = [self.mostly(page, _INVALID_RECORDS, 0.02) for page in records]
        envelope = {
            "account_id": account_id,
            "poll_ts": _MIDNIGHT + timedelta(hours=poll_index),
        }
        result_pages = enumerate(
            (records[:12], self.mostly(records[12:], _EDGE_CASE_RECORD_LISTS, 0.1)),
            start=1,
        )
        return [
            row
            for page, results in result_pages
            for row in self.attempts({**envelope, "page": page}, {"results": results})
        ]

    def patch(self, index: int) -> dict:
        names = ("Name", "Notes", "notes", "Tags", "New", "Other", "a.b `c`")
        change = self.choice(
            (
                None,
                {"name": self.choice(names)},
                {"name": self.choice(names)},
                {"number": {}},
                {"type": {}},
            )
        )
        change = self.mostly(
            change,
            ({}, {"name": 5}, {"name": None}, {"name": "x", "url": {}}, "drop", []),
            0.1,
        )
        patch = self.mostly(
            {self.choice(names): change}, ({}, {"Name": None, "Tags": None}, [1], None)
        )
        body = self.mostly(json.dumps({"properties": patch}), _MALFORMED_BODIES)
        account_id = self.mostly(self.choice(_ACCOUNTS), (99,))
        return {
            "patch_id": index * 31 % 151,
            "account_id": account_id,
            "patch_ts": self.instant(),
            "body": body,
        }
