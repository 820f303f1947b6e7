"""Row factories and a small synthetic dataset whose history ends partway through 14 March 2023."""

from __future__ import annotations

from datetime import datetime, timezone

from tests.support import day

FETCH_DAY = day("2023-03-17")


def order(order_id: str | None, date_str: str, **columns) -> dict:
    return {
        "order_id": order_id,
        "email": "ann@mail.example",
        "transaction_type": "purchase",
        "items": ["product0"],
        "total_item_quantity": 1,
        "total_purchase_usd": 10.0,
        "transaction_timestamp": f"{date_str} 12:00:00",
        "utc_date": day(date_str),
    } | columns


def hit(number: int, date_str: str, **columns) -> dict:
    return {
        "hitid_high": 1,
        "hitid_low": number,
        "visid_high": 1,
        "visid_low": 1,
        "hit_time_gmt": (day(date_str) - day("1970-01-01")).days * 86_400,
        "visit_num": 1,
        "referrer": "mail",
        "consent": True,
        "utc_date": day(date_str),
    } | columns


def user(user_id: int, updated_at: str, region: str | None) -> dict:
    timestamp = datetime.fromisoformat(updated_at).replace(tzinfo=timezone.utc)
    return {
        "user_id": user_id,
        "region": region,
        "updated_at": timestamp,
        "utc_date": timestamp.date(),
    }


def product(price: float | None, date_str: str, product_id: str = "product0") -> dict:
    return {"product_id": product_id, "price": price, "utc_date": day(date_str)}


TABLES = {
    "transaction_log": [*[order("W1", "2023-02-01")] * 2, order("W2", "2023-03-14")],
    "transaction_log_stage": [
        order("W0", "2023-03-13"),
        order("W3", "2023-03-14"),
        order("W4", "2023-03-16"),
        order("W4", "2023-03-16"),
    ],
    "clickstream": [hit(1, "2023-03-13"), hit(2, "2023-03-14")],
    "clickstream_stage": [
        hit(0, "2023-03-13"),
        hit(3, "2023-03-14"),
        hit(4, "2023-03-15"),
        hit(4, "2023-03-15"),
        hit(5, "2023-03-16", visit_num=2**40),
    ],
    "users": [user(1, "2023-01-01", "North"), user(1, "2023-03-01", "West")],
    "users_stage": [user(1, "2023-03-01", "South")],
    "products": [product(10.0, "2023-01-01")],
    "products_stage": [product(12.0, "2023-03-16")],
    "control_totals": [
        {"utc_date": day("2023-03-14"), "metric": "hits", "expected": 2}
    ],
}
