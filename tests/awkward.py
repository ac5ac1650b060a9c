"""A small synthetic archive of edge cases. All data, including the corrupted text, is generated.

Timestamps cluster around minute, block, hour and day boundaries, and often differ by exactly one of
the jobs' thresholds, or by that plus a microsecond. The data includes tied prices, unusual names
and duplicate rows, and is skewed towards one pair and one collector.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import write_archive

BOUNDARY_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 11),
    datetime(2025, 3, 11, 23),
    datetime(2025, 3, 12),
    datetime(2025, 3, 12, 22),
    datetime(2025, 3, 12, 22, 5),
    datetime(2025, 3, 12, 23),
]
PAIRS = (
    ["BTC/USDT"] * 6 + ["ETH/USDT", "ETH/BTC"] * 2 + ["BNB/USDC", "Ω/ETH", "B:😀/USDT"]
)
EDGE_CASE_PAIRS = [
    "",
    "btc/usdt",
    " BTC/USDT",
    "A/B/C",
    "X/X",
    "/USDT",
    "USDT/EUR",
    "Ｂ%_/USDT",
]
VENUES = [
    ("alpha", "list", "https://alpha.example/all", 0.1),
    ("beta", "nested", "https://beta.example/{}/spot", 0.0),
    ("gamma", "map", "https://gamma.example/board", 0.25),
    ("Alpha", "list", "https://alpha.example/other", None),
    ("épsilon", "map", "https://epsilon.example/board", 100.0),
    ("zeta", "csv", "https://zeta.example/file", -1.0),
]
EXCHANGES = ["alpha", "beta", "gamma"] * 4 + [
    "Alpha",
    "épsilon",
    "zeta",
    "unlisted",
    "",
]
SYMBOLS = [
    "BTCUSDT",
    "XBTUSDT",
    "ETHUSDT",
    "XBTEUR",
    "BTC-USD",
    "ETH-USD",
    "X-USDT",
    "btcusdt",
]
INVALID_NUMBERS = [None, 0.0, -1.0, math.nan, math.inf, -math.inf]
COLLECTORS = [1, 1, 1, 2, 3]


class _RandomDataGenerator(random.Random):
    def rarely(self, edge_cases: list, default, probability: float = 0.05):
        return self.choice(edge_cases) if self.random() < probability else default

    def time(self, reach: int = 130) -> datetime:
        step = self.choice([1, 1, 10, 30])
        seconds = self.randint(-reach, reach) // step * step
        micros = self.choice([0, 0, 0, 0, 1, -1, 500_000, 120])
        return self.choice(BOUNDARY_TIMESTAMPS) + timedelta(
            seconds=seconds, microseconds=micros
        )

    def pair(self) -> str:
        return self.rarely(EDGE_CASE_PAIRS, self.choice(PAIRS))

    def price(self) -> float:
        typical = self.choice(
            [100.0, 100.0, 100.005, 100.2, round(self.uniform(99.5, 101), 3)]
        )
        return self.rarely([1000.0, 10.0, 103.0], typical, 0.02)

    def opportunity(self, ts, pair) -> tuple:
        boundary_profits = [0.01, 0.5, 0.125, 2.675, -0.2]
        profit = self.choice(
            [*boundary_profits, self.uniform(0, 2), self.uniform(0, 2)]
        )
        exchanges = (self.rarely([None], self.choice(EXCHANGES[:2])) for _ in range(2))
        numbers = (
            self.rarely(INVALID_NUMBERS, x)
            for x in (self.price(), self.price(), profit, 0.0)
        )
        return (ts, pair, *exchanges, *numbers)

    def spoil(self, document) -> str:
        text = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.rarely([1], None)
        )
        truncated = text[: self.randrange(len(text))]
        return self.rarely(
            [truncated, text + "x", text * 2, f"[{text}]", "", "null", "<html>"], text
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 20
        self.shuffle(rows)
        return rows


def _generate_body(rng: _RandomDataGenerator, shape: str) -> str | None:
    def generate_price():
        edge_cases = [
            None,
            "",
            "n/a",
            "0",
            "-1",
            "1e999",
            "NaN",
            "1,5",
            True,
            [1],
            7,
            " +1.5e2 ",
            "5.",
        ]
        return rng.rarely(edge_cases, str(rng.price()), 0.2)

    if shape == "list":
        items = [
            {"symbol": symbol, "price": generate_price()}
            for symbol in rng.choices(SYMBOLS[:4], k=4)
        ]
        items = items[: rng.randint(0, 4)]
        document = [
            rng.rarely([5, None, {"price": "1"}, {"symbol": "A"}], item)
            for item in items
        ]
    elif shape == "nested":
        document = {
            "data": rng.rarely([{}, [], "text", None], {"amount": generate_price()})
        }
    else:
        tickers = {
            symbol: rng.rarely(
                [{}, {"c": []}, {"c": "1"}, 5, None], {"c": [generate_price(), "1"]}
            )
            for symbol in rng.sample(SYMBOLS[:4], rng.randint(0, 4))
        }
        document = {"error": [], "result": rng.rarely([[], None], tickers)}
    return rng.rarely([None, '{"code": 429}', "<html>"], rng.spoil(document), 0.3)


def _generate_message(rng: _RandomDataGenerator, ts: datetime) -> bytes | None:
    prices = {
        exchange: rng.rarely(
            [*INVALID_NUMBERS, "NaN", "-Infinity", "1.5", 100], rng.price()
        )
        for exchange in rng.sample(EXCHANGES, rng.randint(0, 5))
    }
    if rng.random() < 0.7:
        prices["frozen"] = rng.rarely([100.1], 100.0)
    invalid_timestamps = [
        None,
        5,
        "soon",
        "2025-02-30T00:00:00",
        str(ts),
        ts.isoformat() + "Z",
    ]
    timespec = rng.choice(["auto", "microseconds"])
    document = {
        "timestamp": rng.rarely(invalid_timestamps, ts.isoformat(timespec=timespec)),
        "trading_pair": rng.rarely([None, 5, ["A"]], rng.pair(), 0.02),
        "prices": rng.rarely([None, [], "none"], prices, 0.02),
        "max_diff": rng.choice([0.0, 0.2, 0.2, None, math.nan, "0.2"]),
        "max_diff_pct": rng.choice([0.0, 0.2, 0.201, 0.21]),
    }
    return rng.rarely([None, b"\xff\xfe"], rng.spoil(document).encode(), 0.01)


def _generate_messages(rng: _RandomDataGenerator) -> list:
    rows = []
    for _ in range(1500):
        ts = rng.time(reach=40)
        message = _generate_message(rng, ts)
        for _ in range(rng.rarely([2, 3], 1)):
            delay = rng.choice([0, 0.25, 0.25, 1, 30, 60, 60.000001, 600, -2])
            rows.append(
                (ts + timedelta(seconds=rng.rarely([-7200], delay, 0.005)), message)
            )
    return [(message_id, *row) for message_id, row in enumerate(rows)]


def _generate_cache_writes(rng: _RandomDataGenerator, stored_rows: list) -> list:
    field_names = "timestamp trading_pair buy_exchange sell_exchange buy_price sell_price profit_pct"
    recent_rows = [
        row
        for row in stored_rows
        if row[0] > BOUNDARY_TIMESTAMPS[4] - timedelta(minutes=5)
    ]
    rows = []
    for write_id in range(700):
        row = rng.choice(rng.rarely([stored_rows], recent_rows))
        row = rng.rarely(
            [rng.opportunity(*row[:2]), rng.opportunity(rng.time(), "N/EW")], row
        )
        values = [
            rng.rarely([None, "1", 5], v, 0.01) for v in (row[0].isoformat(), *row[1:])
        ]
        payload = rng.spoil(dict(zip([*field_names.split(), "volume_limit"], values)))
        cached_at = rng.choice(BOUNDARY_TIMESTAMPS[4:]) + timedelta(
            seconds=rng.randint(-3, 3) * 20
        )
        rows.append((write_id, f"arbitrage:{row[1]}:{row[0]}", payload, cached_at))
    return rows


def write_edge_case_archive(output_dir, seed: int = 0) -> str:
    """Write the archive and return its path."""
    rng = _RandomDataGenerator(seed)
    shape_by_exchange = {exchange: shape for exchange, shape, *_ in VENUES}

    def generate_payload(payload_id: int) -> tuple:
        exchange = rng.choice(EXCHANGES)
        requested_symbol = rng.rarely([None], rng.choice(SYMBOLS[4:7]))
        body = _generate_body(rng, shape_by_exchange.get(exchange, "list"))
        return (
            payload_id,
            rng.choice(COLLECTORS),
            exchange,
            requested_symbol,
            rng.time(reach=12),
            body,
        )

    def generate_quote(seq: int) -> tuple:
        fields = (rng.time(reach=200), rng.choice(EXCHANGES), rng.pair())
        nullable_fields = (rng.rarely([None], field, 0.01) for field in fields)
        return seq, *nullable_fields, rng.rarely(INVALID_NUMBERS, rng.price())

    def generate_write(write_id: int) -> tuple:
        row = rng.choice(stored_rows[:60])
        key = (rng.rarely([None, rng.time()], row[0]), rng.rarely([None], row[1]))
        return write_id, rng.randint(1, 6), *rng.choice([row, rng.opportunity(*key)])

    def generate_request(request_id: int) -> tuple:
        endpoint = rng.choice(
            ["history"] * 2 + ["current"] * 2 + ["performance", "health"]
        )
        hours = rng.choice([None, 1, 2, 23, 24, 47, 168, 0, -1, 2**31 - 1])
        min_profit = rng.choice(
            [None, 0.0, 0.01, 0.5, -1.0, math.nan, math.inf, -math.inf]
        )
        return (
            request_id,
            rng.time(),
            endpoint,
            rng.rarely([None], rng.pair(), 0.2),
            hours,
            min_profit,
        )

    keys = dict.fromkeys((rng.time(), rng.pair()) for _ in range(2500))
    stored_rows = [rng.opportunity(*key) for key in keys]
    symbols = [
        (c, e, s) for c in (1, 2) for e in sorted(set(EXCHANGES)) for s in SYMBOLS
    ]
    watched_pairs = [
        (c, p)
        for c in (1, 2, 3, 4)
        for p in ("BTC/USDT", "ETH/USDT", "X/USDTT", "NO/NE")
    ]
    return write_archive(
        output_dir,
        venues=VENUES,
        venue_symbols=rng.with_copies(rng.sample(symbols, len(symbols) * 3 // 4)),
        watched_pairs=rng.with_copies(rng.sample(watched_pairs, 13)),
        poll_ticks=[
            (n, rng.choice(COLLECTORS) if n else 9, rng.time(12)) for n in range(200)
        ],
        venue_payloads=rng.with_copies(
            [generate_payload(payload_id) for payload_id in range(900)]
        ),
        venue_quotes=rng.with_copies([generate_quote(seq) for seq in range(-50, 4000)]),
        price_messages=_generate_messages(rng),
        stored_opportunities=stored_rows,
        opportunity_writes=rng.with_copies(
            [generate_write(write_id) for write_id in range(500)]
        ),
        cache_writes=_generate_cache_writes(rng, stored_rows),
        api_requests=[generate_request(request_id) for request_id in range(400)],
    )
