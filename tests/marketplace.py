"""Builders for small test exports. All names, comments, malformed text and numbers are synthetic."""

from __future__ import annotations

import json
import math
import random
import unicodedata
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import EXPORT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}

MALFORMED_TIMESTAMPS = (
    "",
    "pending",
    "2017-02-30 10:00:00",
    "2017-03-01",
    "2017-03-01T10:00:00",
    " 2017-03-01 10:00:00",
    "2017-03-01 10:00:00\n",
    "2017-03-01 10:00:00.5",
    "2017-03-01 24:00:00",
    "2017-3-1 10:00:00",
    "31/01/2018 14:05",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
)
COMMENTS = (
    "fine",
    "",
    " padded ",
    "NA",
    "na",
    'she said "no", twice',
    "line\nbreak",
    "line\r\nbreak",
    "ends in a backslash\\",
    '\\"',
    "#1 👍",
    "very long " * 3000,
)

_STATES = ("SP", "SP", "SP", "RJ", "RJ", "TB")
_UNKNOWN_STATES = ("sp", "", "SP ")
_ZIPS = (1000, 1000, 1000, 9999, 19999, 20000, 24000, 30500, 99999)
_CITIES = (
    *(
        "São Vale",
        "sao vale",
        "SÃO VALE",
        "são vale ",
        unicodedata.normalize("NFD", "São Vale"),
    ),
    *("sÃ£o vale", "itá", "Itá", "Søby", "東町", ""),
)
_CATEGORIES = (
    "lamps",
    "lamps",
    "rugs",
    "rugs",
    "mugs",
    "LAMPS",
    "unknown",
    "pc_gamer",
    "",
)


def write_table(path: Path, export_name: str, records: list) -> None:
    """Write an export to Parquet. Each record is a dict or a tuple of leading column values."""
    fields = [field.split() for field in EXPORT_SCHEMAS[export_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def write_exports(folder: Path, **tables: list) -> str:
    for export_name in EXPORT_SCHEMAS:
        if not (path := folder / f"{export_name}.parquet").exists():
            write_table(path, export_name, tables.get(export_name, []))
    return str(folder)


def feed(name: str, frequency: str, *observations: tuple[str | None, object]) -> tuple:
    body = json.dumps([{"data": day, "valor": value} for day, value in observations])
    return name, len(name), frequency, 200, body


def make_daily_orders(counts: dict[date, int]) -> list[tuple]:
    return [
        (f"{day}-{index}", "c", "delivered", f"{day} 12:00:00")
        for day, count in counts.items()
        for index in range(count)
    ]


class _RandomDataGenerator(random.Random):
    def spoil(self, value: object, *edge_cases: object) -> object:
        """Return `value`, replacing it with null or an edge case 10% of the time."""
        return self.choice((None, *edge_cases)) if self.random() < 0.1 else value

    def key(self, prefix: str, count: int) -> str:
        """Return one of `count` IDs, forcing a third of draws to the first to create a hot key."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(count):x}"

    def time(self, timestamp: datetime) -> str | None:
        return self.spoil(str(timestamp), *MALFORMED_TIMESTAMPS)

    def amount(self) -> float | None:
        return self.spoil(
            self.randrange(2000) / 100, 0.0, -5.5, 1.005, math.nan, math.inf
        )

    def place(self) -> tuple:
        state = self.spoil(self.choice(_STATES), *_UNKNOWN_STATES)
        return self.spoil(self.choice(_ZIPS)), self.spoil(self.choice(_CITIES)), state


def _generate_order(rng: _RandomDataGenerator, index: int) -> tuple:
    purchased_at = datetime(2016, 8, 25) + timedelta(
        minutes=rng.randrange(795 * 24 * 60)
    )
    if index < 4:
        purchased_at = datetime(
            *((2015, 12, 31), (2016, 1, 1), (2018, 12, 30), (2018, 12, 31))[index]
        )
    hour_offsets = (0, rng.randint(-2, 30), rng.randint(-2, 90), rng.randint(-20, 600))
    timestamps = [purchased_at + timedelta(hours=offset) for offset in hour_offsets]
    if index % 40 == 5:
        timestamps[-1] += timedelta(days=380)
    estimated_delivery = purchased_at.replace(hour=0, minute=0) + timedelta(
        days=rng.randint(5, 25)
    )
    status = rng.spoil(
        rng.choice(("delivered", "delivered", "created")), "Delivered", " ", ""
    )
    customer_id = rng.spoil(rng.key("c", 150), "nobody")
    return (
        f"o{index:x}",
        customer_id,
        status,
        *map(rng.time, (*timestamps, estimated_delivery)),
    )


def _generate_item(rng: _RandomDataGenerator) -> tuple:
    foreign_keys = rng.spoil(rng.key("p", 62)), rng.spoil(rng.key("s", 13))
    deadline = rng.time(datetime(2017, 10, 15, 0, 30))
    return (
        rng.key("o", 410),
        rng.randint(1, 9),
        *foreign_keys,
        deadline,
        rng.amount(),
        rng.amount(),
    )


def _generate_review(rng: _RandomDataGenerator, source_row: int) -> tuple:
    ids_and_score = (
        rng.key("r", 400),
        rng.spoil(rng.key("o", 410)),
        rng.spoil(rng.randint(1, 5), 0, 6),
    )
    comments = [rng.spoil(rng.choice(COMMENTS)) for _ in range(2)]
    timestamps = [rng.time(datetime(2018, 1, rng.randint(1, 3))) for _ in range(2)]
    return source_row, *ids_and_score, *comments, *timestamps


def _generate_geolocation(rng: _RandomDataGenerator) -> tuple:
    zip_prefix, city, state = rng.place()
    lat = rng.spoil(
        -20 - rng.randrange(12) / 4 + (zip_prefix or 0) / 10_000, 0.0, 95.0, math.nan
    )
    lng = 0.0 if lat == 0 else rng.spoil(-46 - rng.randrange(4) / 4, 200.0)
    return zip_prefix, lat, lng, city, state


def _generate_feeds(rng: _RandomDataGenerator) -> list[tuple]:
    def generate_series(step_days: int) -> list[tuple]:
        days = [date(2016, 8, 20) + timedelta(days=n) for n in range(0, 760, step_days)]
        values = (
            rng.spoil(f"{rng.uniform(2, 3):.2f}", "", "NaN", "1,5", -2, 0) for _ in days
        )
        return [(f"{day:%d/%m/%Y}", value) for day, value in zip(days, values)]

    valid_body = '[{"data": "01/01/2017", "valor": "1"}]'
    invalid_bodies = (
        None,
        "",
        "[]",
        "null",
        valid_body[1:-1],
        valid_body[:-1],
        valid_body + "x",
        "[1]",
        "[null]",
    )
    return [
        feed(
            "usd_brl_rate",
            "daily",
            *generate_series(3),
            ("04/10/2016", "2.5e0"),
            (None, "9"),
        ),
        feed("selic_target", "irregular", *generate_series(50)),
        feed("ipca_inflation", "monthly", *generate_series(30), ("31/02/2017", "1")),
        feed("flat", "daily", ("01/01/2017", "0.1"), ("01/06/2017", "0.1")),
        feed("too_early", "daily", ("01/01/2015", "1")),
        ("refused", 1, "daily", 503, valid_body),
        *(
            (f"broken_{n}", n, "daily", 200, body)
            for n, body in enumerate(invalid_bodies)
        ),
    ]


def generate_dirty_marketplace(seed: int = 7) -> dict[str, list]:
    """Generate all marketplace exports with nulls, duplicates, hot keys and invalid values."""
    rng = _RandomDataGenerator(seed)
    items = [_generate_item(rng) for _ in range(700)]
    payments = [
        (rng.key("o", 410), rng.randint(1, 6), rng.spoil("card"), 1, rng.amount())
        for _ in range(450)
    ]
    points = [_generate_geolocation(rng) for _ in range(400)]
    return {
        "raw_orders": [_generate_order(rng, index) for index in range(400)],
        "raw_order_items": items + items[:30],
        "raw_payments": payments + payments[:30],
        "raw_reviews": [
            _generate_review(rng, row) for row in rng.sample(range(5000), 450)
        ],
        "raw_customers": [
            (f"c{n:x}", rng.spoil(rng.key("b", 90), ""), *rng.place())
            for n in range(150)
        ],
        "raw_sellers": [(f"s{n:x}", *rng.place()) for n in range(12)]
        + [("idle", 5000)],
        "raw_products": [
            (
                f"p{n:x}",
                rng.spoil(rng.choice(_CATEGORIES)),
                *(rng.amount() for _ in range(7)),
            )
            for n in range(60)
        ],
        "raw_geolocation": points + points[:80] + points[:1] * 200,
        "indicator_feeds": _generate_feeds(rng),
        "category_names": [("lamps", "lights"), ("rugs", None), ("pc_gamer", "games")],
        "state_figures": [
            ("SP", "Upland", "Coast", 4_000_000, 50.0, 80.0, 15.0, 90.0, 2000.0),
            ("RJ", "Bayside", "Coast", None, 30.0, 70.0, 12.0, 85.0, 0.0),
            ("TB", "Três Rios", "Forest", 90_000, math.nan, None, 8.0, 60.0, 0.0),
            ("XA", "Far, away", "Forest", 0, 20.0, 50.0, None, 55.0, None),
        ],
        "public_holidays": [
            (date(2016, 1, 1), "New year"),
            (date(2017, 2, 27), "CARNIVAL Monday"),
            (date(2017, 2, 28), "Carnaval"),
            (date(2017, 11, 15), 'The "Day", of days'),
        ],
    }


def order(order_id, purchased_at, customer="c", status="delivered", **day_offsets):
    """Build an order row with milestone timestamps given as day offsets from the purchase."""
    start = datetime.fromisoformat(purchased_at)
    milestones = ("approved", "handed", "delivered", "promised")
    timestamps = (
        str(start + timedelta(day_offsets[name])) if name in day_offsets else None
        for name in milestones
    )
    return order_id, customer, status, str(start), *timestamps


def make_item(order_id, price, product="p", seller="s", place=1, freight=0.0):
    return order_id, place, product, seller, None, price, freight
