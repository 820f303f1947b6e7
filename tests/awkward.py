"""Generate small edge-case extracts with many ties, nulls, duplicates and boundary values.

All names, addresses and corrupted values are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.extracts import EXTRACT_SCHEMAS

NAN, INF = float("nan"), float("inf")

NAMES = ["ann", "anne", "an", "änn", "nan", "bob", "b😀b", "cy"]
EMAILS = [f"{name}@mail.example" for name in NAMES]
EDGE_CASE_EMAILS = [
    None,
    "",
    " ",
    " Ann@mail.example ",
    "ann@mail.exampl",
    "nn@mail.example",
    "x",
    "y",
]
PRODUCTS = [
    "product0",
    "product0",
    "product1",
    "product2",
    "PRODUCT0",
    "thé/=%",
    "",
    None,
]
PAGES = ["home", "Home", "cart", "detail/product0", "", "ｚ", "😀", None]
CAMPAIGNS = [None, None, None, "", "mail_a", "Mail_a", "search_b", "banner_冬"]
EVENTS = ["page_view", *["product_view"] * 2, *["cart_add"] * 2, "checkout", "purchase"]
AMOUNTS = [None, NAN, INF, -INF, -5.0, 0.0, 9.99, 17.68, 17.68, 35.36, 120.5]
TIMESTAMPS = [
    "2021-09-05 17:17:29",
    "2021-09-05T17:17:29Z",
    "2021-09-05T17:17:29.491Z",
    "2021-09-05T23:17:29-05:00",
    "  2021-09-05 17:17:29 ",
    "2021-09-05",
    "2021-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "07/19/2022 18:40",
    "17:17:29",
    "now",
    "",
    None,
]
ORDER_DAYS = [
    date.fromisoformat(day)
    for day in (
        *(
            "2020-02-29",
            "2020-03-01",
            "2020-12-31",
            "2021-01-01",
            "2021-03-15",
            "2021-12-10",
        ),
        *(
            "2022-06-01",
            "2022-07-01",
            "2022-08-01",
            "2022-11-30",
            "2022-12-01",
            "2023-01-31",
        ),
        *(
            "2023-03-01",
            "2023-03-04",
            "2023-03-05",
            "2023-03-08",
            "2023-03-09",
            "2023-03-14",
        ),
    )
]
HIT_DAYS = [
    date(2023, 1, 31),
    date(2023, 2, 1),
    *(date(2023, 3, day) for day in (1, 2, 7, 8, 14)),
]
STAGED_DAYS = [*(date(2023, 3, day) for day in (1, 14, 15, 31)), date(2023, 4, 1)]
HIT_GAPS_SECONDS = [0, 0, 1, 5, 59, 60, 1799, 1800, 1801, 3600, 3601]
EDGE_CASE_EPOCHS = [None, 0, -1, -1800, 1_678_000_000_000, 2**63 - 1, -(2**63) + 4000]


def write_edge_case_extracts(output_dir: Path, seed: int = 1) -> str:
    return write_extracts(output_dir, generate_edge_case_tables(Random(seed)))


def write_extracts(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every extract as Parquet. Extracts missing from ``tables`` are written empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(rng: Random) -> dict[str, list[dict]]:
    orders = [_random_order(rng, ORDER_DAYS) for _ in range(500)]
    hits = [
        hit for _ in range(150) for hit in _random_visit_hits(rng, HIT_DAYS)
    ] + _random_crawler_hits(rng)
    users = _random_users(rng, 25)
    products = _random_products(rng, ORDER_DAYS)
    corrected_orders = [
        {**order, "utc_date": rng.choice(STAGED_DAYS)} for order in orders[:10]
    ]
    tables = {
        "transaction_log": orders,
        "transaction_log_stage": [_random_order(rng, STAGED_DAYS) for _ in range(60)]
        + rng.sample(orders, 60)
        + corrected_orders,
        "clickstream": hits,
        "clickstream_stage": [
            hit for _ in range(30) for hit in _random_visit_hits(rng, STAGED_DAYS)
        ]
        + rng.sample(hits, 100),
        "users": list(users.values()),
        "users_stage": list(
            (_random_users(rng, 30) | dict(list(users.items())[::3])).values()
        ),
        "products": list(products.values()),
        "products_stage": list(
            _random_products(rng, STAGED_DAYS[:3], "product3").values()
        ),
    }
    tables = {
        name: rows + rng.choices(rows, k=len(rows) // 8)
        for name, rows in tables.items()
    }
    tables["control_totals"] = [
        {
            "utc_date": day,
            "metric": metric,
            "expected": rng.choice([None, 0, 10, 30, 50, 200]),
        }
        for day in sorted({*HIT_DAYS[1:], *STAGED_DAYS[:-1], date(2019, 1, 1)})
        for metric in ("hits", "visitors", "Hits")
    ]
    return tables


def _email(rng: Random) -> str | None:
    guest_email = f"guest{rng.randrange(60)}@mail.example"
    return rng.choice([*EMAILS, *EDGE_CASE_EMAILS, *[guest_email] * 12])


def _random_order_id(rng: Random) -> str | None:
    return rng.choice([None, "", *[f"W{rng.randrange(400)}"] * 18])


def _random_order(rng: Random, days: list[date]) -> dict:
    item_lists = [rng.choices(PRODUCTS, k=size) for size in (0, 1, 1, 2, 3, 7)]
    items = rng.choice([None, *item_lists])
    return {
        "order_id": _random_order_id(rng),
        "email": _email(rng),
        "transaction_type": rng.choice(
            ["purchase"] * 7 + ["return"] * 3 + ["Purchase", None]
        ),
        "items": items,
        "total_item_quantity": rng.choice([None, -1, *[len(items or [])] * 6]),
        "total_purchase_usd": rng.choice(AMOUNTS),
        "transaction_timestamp": rng.choice(TIMESTAMPS),
        "utc_date": rng.choice(days),
    }


def _midnight_epoch_seconds(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 86_400


def _random_visit_hits(rng: Random, days: list[date]) -> list[dict]:
    def add_noise(value, *noise_values):
        return value if rng.random() < 0.93 else rng.choice(noise_values)

    day, email = rng.choice(days), _email(rng)
    visitor_id = rng.randrange(-3, 4), rng.randrange(6)
    visit_start = hit_time = _midnight_epoch_seconds(day) + rng.choice(
        [0, 1, 3599, 86_399]
    )
    hits = []
    for _ in range(rng.choice([1, 2, 3, 5, 12])):
        hits.append(
            {
                "hitid_high": add_noise(rng.randrange(30), None),
                "hitid_low": add_noise(rng.randrange(30), None),
                "visid_high": add_noise(visitor_id[0], None),
                "visid_low": add_noise(visitor_id[1], None),
                "hit_time_gmt": add_noise(hit_time, *EDGE_CASE_EPOCHS),
                "cust_hit_time_gmt": add_noise(
                    hit_time + rng.choice(HIT_GAPS_SECONDS), *EDGE_CASE_EPOCHS
                ),
                "visit_start_time_gmt": add_noise(visit_start, None, visit_start + 5),
                "first_hit_time_gmt": add_noise(visit_start, None, visit_start + 1),
                "campaign": rng.choice(CAMPAIGNS),
                "currency": add_noise("USD", "usd", None),
                "os": add_noise("Desk", "desk ", None),
                "pagename": rng.choice(PAGES),
                "event_name": add_noise(rng.choice(EVENTS), "Purchase", None),
                "product_id": rng.choice(PRODUCTS),
                "order_id": _random_order_id(rng),
                "email": add_noise(rng.choice([email, None]), "", _email(rng)),
                "page_url": rng.choice([None, "https://shop.example/"]),
                "visit_num": add_noise(1, 2, None),
                "referrer": rng.choice([None, "https://shop.example/"]),
                "consent": rng.choice([None, True, False]),
                "utc_date": add_noise(day, *days),
            }
        )
        hit_time += rng.choice(HIT_GAPS_SECONDS)
    last_hit = hits[-1]
    return [
        *hits,
        {
            **last_hit,
            "page_url": last_hit["referrer"],
            "referrer": last_hit["page_url"],
        },
    ]


def _random_crawler_hits(rng: Random) -> list[dict]:
    """Generate a skewed visitor with a third of all hits, in a burst spanning an hour boundary."""
    template = _random_visit_hits(rng, HIT_DAYS)[0] | {
        "visid_high": 9,
        "visid_low": 9,
        "campaign": None,
    }
    hour_boundary = _midnight_epoch_seconds(template["utc_date"]) + 7200
    return [
        template
        | {
            "hitid_low": 100 + i,
            "hit_time_gmt": hour_boundary + int(rng.triangular(-150, 150)),
            "pagename": rng.choice(PAGES),
        }
        for i in range(400)
    ]


def _random_users(rng: Random, count: int) -> dict[tuple, dict]:
    versions = {}
    for _ in range(3 * count):
        user_id = rng.randrange(count)
        day = rng.choice(ORDER_DAYS[::2])
        updated_at = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        updated_at += timedelta(seconds=rng.choice([-1, 0, 1, 86_399]))
        versions[user_id, updated_at] = {
            "user_id": user_id,
            "email": rng.choice(
                [[None, "", "x", *EMAILS[::2]][user_id % 7]] * 6 + [EMAILS[5]]
            ),
            "region": rng.choice(["North", "North", "North", "Süd", None]),
            "tier": rng.choice(["basic"] * 6 + [None]),
            "account_status": rng.choice(["active"] * 6 + ["closed"]),
            "signup_date": rng.choice([None, date(2019, 1, 1)]),
            "updated_at": updated_at,
            "utc_date": rng.choice(ORDER_DAYS),
        }
    return versions


def _random_products(
    rng: Random, days: list[date], *extra_product_ids: str
) -> dict[tuple, dict]:
    return {
        (product_id, day): {
            "product_id": product_id,
            "price": rng.choice(
                [None, NAN, INF, -3.0, 0.0, *[9.99, 17.68, 17.68, 0.29] * 3]
            ),
            "category": rng.choice(["kitchen", "kitchen", "décor", None]),
            "utc_date": day,
        }
        for product_id in ("product0", "product1", "product2", "", *extra_product_ids)
        for day in rng.sample(days, len(days) // 2)
    }
