"""A small synthetic shop dataset with far more data quality issues than production data.

Values are sampled from short lists, so ties, duplicates and conflicts are common. Keys are skewed:
one customer has a third of the orders and account updates, and one order ID is a hot key in two
tables.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tillbook.sources.schemas import TABLES

GUEST, HOT_ORDER = 1, 7

PRODUCT_NAMES = [
    *("Apple iPhone", "apple iphone", "Apple Airpods Headphones", "Macbook Air Laptop"),
    *(
        "Sleeve for Macbook",
        "ThinkPad Laptop",
        "Samsung Tablet",
        "bose earbuds",
        "Bose Soundbar",
    ),
    *(
        "27in 4K gaming monitor",
        '27in"" 4k gaming monitor',
        "Cable, 2m",
        "小型カメラ",
        "🎧",
        "",
    ),
]
PRICES = [
    "-20",
    "0.00",
    "0.01",
    "1.01",
    "49.99",
    "50.00",
    "50.01",
    "100.0",
    "999.99",
    "2500.00",
]
COUNTRY_REGIONS = [
    *(
        ("US", "NA"),
        ("US", "NA"),
        ("CA", "NA"),
        ("DO", "NA"),
        ("DO", "LATAM"),
        ("NA", "EMEA"),
    ),
    *(("JP", "APAC"), ("ZZ", None), ("XE", ""), (None, "NA")),
]


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    order_ids = [HOT_ORDER, *range(10**11, 10**11 + 400 * 4_000, 4_000)]
    customer_ids = [*range(100_000, 100_000 + 70 * 15_000, 15_000)]
    dates = [date(2019, 1, 1) + timedelta(rng.randrange(1826)) for _ in range(120)]
    dates += [
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2022, 1, 1),
        date(2022, 3, 31),
    ] * 3

    def sample_value(values, null_rate=0.08):
        return None if rng.random() < null_rate else rng.choice(values)

    def sample_customer_id(null_rate=0.05):
        return GUEST if rng.random() < 1 / 3 else sample_value(customer_ids, null_rate)

    def sample_order_id(null_rate=0.04):
        return HOT_ORDER if rng.random() < 0.06 else sample_value(order_ids, null_rate)

    def make_order():
        return {
            "id": sample_order_id(),
            "customer_id": sample_customer_id(),
            "purchase_ts": sample_value(dates),
            "product_id": sample_value(["0001", "1a2b", "777c", "beef", "9999", ""]),
            "product_name": sample_value(PRODUCT_NAMES),
            "currency": sample_value(["USD", "AUD", "EUR", "usd"]),
            "usd_price": sample_value(PRICES),
            "purchase_platform": sample_value(
                ["website", "mobile app", "mobile web", "Website"]
            ),
        }

    def make_status():
        purchase_date = rng.choice(dates)
        event_dates = [
            purchase_date + timedelta(offset)
            for offset in (-2, 0, 1, 3, 8, 15, 40, 365)
        ]
        shipping_dates = {
            "ship_ts": sample_value(event_dates, 0.2),
            "delivery_ts": sample_value(event_dates, 0.3),
        }
        return {
            "purchase_ts": sample_value([purchase_date]),
            **shipping_dates,
            "refund_ts": sample_value(event_dates, 0.5),
        }

    def make_account():
        return {
            "loyalty_program": sample_value([0, 1]),
            "created_on": sample_value(dates),
            "account_creation_method": sample_value(
                ["desktop", "mobile", "tablet", "mobile "]
            ),
            "marketing_channel": sample_value(["email", "affiliate", "direct", ""]),
            "country_code": sample_value(
                ["US", "US", "CA", "DO", "NA", "JP", "JP", "ZZ", "XE", "us"]
            ),
        }

    def make_change_event(update_id, key, values):
        op = rng.choice(["upsert", "upsert", "upsert", "DELETE", "delete"])
        changed_at = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(60))
        return {
            "update_id": update_id,
            **key,
            "op": op,
            "changed_at": changed_at,
            **values,
        }

    def make_export_line():
        fields = [
            "" if value is None else str(value) for value in make_order().values()
        ]
        quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
        line = ",".join(
            rng.choice(pair) for pair in zip(fields, quoted_fields, strict=True)
        )
        malformed_lines = [
            "",
            line[: len(line) // 2],
            line + ",",
            ",".join(TABLES["store_orders"]),
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.15 else line

    def add_duplicates(records):
        records += rng.choices(records, k=len(records) // 8)
        rng.shuffle(records)
        return records

    account_payloads = [make_account(), make_account(), {}]
    accounts = [
        {"id": sample_value(customer_ids), **make_account()} for _ in range(110)
    ]
    accounts += [{"id": GUEST, **make_account()} for _ in range(8)]
    return {
        "store_orders": add_duplicates([make_order() for _ in range(600)]),
        "order_status": add_duplicates(
            [{"order_id": sample_order_id(), **make_status()} for _ in range(500)]
        ),
        "store_customers": add_duplicates(accounts),
        "geo_lookup": [
            {"country": country, "region": region}
            for country, region in COUNTRY_REGIONS
        ],
        "status_updates": add_duplicates(
            [
                make_change_event(
                    update_id, {"order_id": sample_order_id(null_rate=0)}, make_status()
                )
                for update_id in range(400)
            ]
        ),
        "customer_updates": add_duplicates(
            [
                make_change_event(
                    update_id,
                    {"customer_id": sample_customer_id(null_rate=0)},
                    rng.choice(account_payloads),
                )
                for update_id in range(300)
            ]
        ),
        "order_export_lines": [
            {
                "line_id": line_id,
                "file_name": f"orders-{line_id // 50}.csv",
                "raw_line": make_export_line(),
            }
            for line_id in rng.sample(range(300), 300)
        ],
        "loyalty_joins": add_duplicates(
            [
                {
                    "customer_id": sample_customer_id(null_rate=0),
                    "joined_on": sample_value(dates),
                }
                for _ in range(60)
            ]
        ),
    }
