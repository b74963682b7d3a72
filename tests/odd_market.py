"""Generate a small synthetic marketplace dataset of edge cases for the tests."""

import csv
import io
import random
import unicodedata
from datetime import datetime, timedelta

from basketry.sources.schemas import SOURCE_TABLES

START_DATE = datetime(2022, 11, 20)

# Synthetic review comments for each score, followed by Unicode, whitespace and quoting edge cases.
COMMENTS = {
    "1": "Péssimo, não recebi o produto",
    "2": "ruim, veio com defeito",
    "3": "razoável pelo preço",
    "4": "bom produto, gostei",
    "5": "ÓTIMO, recomendo muito",
}
EDGE_CASE_COMMENTS = [
    "",
    " \t\u00a0\u3000",
    "\u3000 ótimo, recomendo muito\n",
    unicodedata.normalize("NFD", "Não é ótimo"),
    'disse "não",\r\ne depois \\"sim\\',
    "uma\rlinha\n\noutra",
    "😀👍",
    "\x1c",
    "ΟΔΟΣ İ 商品 ٣² x_y",
    "muito bom " * 400 + "fim",
]
EDGE_CASE_SCORES = [None, "", " 4 ", "\t4", "05", "4.0", "6", "0", "n/a", "٣", "5\n"]

TRANSLATIONS = [
    ("casa", "home"),
    ("casa_2", "home"),
    ("brinquedos", "Toys"),
    ("optica", "óptics"),
    ("vinhos", "wine"),
    ("sem_nome", None),
    ("sem_uso", "unused"),
]


def _generate_products(rng: random.Random) -> list[tuple]:
    categories = [
        "casa",
        "casa_2",
        "brinquedos",
        "optica",
        "vinhos",
        "sem_nome",
        "Casa",
        None,
    ]
    random_products = [
        (
            f"p{n:02}",
            rng.choice(categories),
            *(float(rng.randrange(40)) for _ in range(5)),
        )
        for n in range(36)
    ]
    identical_products = [
        (f"twin{n:02}", "casa", 1.0, 0.0, 20.0, 10.0, 15.0) for n in range(24)
    ]
    return [
        *random_products,
        *identical_products,
        ("blank", *[None] * 6),
        ("Ü", "vinhos", None, 3.0, None, 1.0, 2.0),
    ]


def _generate_order_tables(
    rng: random.Random, product_ids: list[str]
) -> dict[str, list]:
    customers = []
    orders = []
    items = []
    payments = []
    reviews = []
    for n in range(210):
        order_id, customer_id = f"o{n:03}", f"c{n:03}"
        customer_key = (
            "reseller" if n % 3 == 0 else rng.choice([None, "", *map(str, range(70))])
        )
        purchased_at = START_DATE + timedelta(
            days=rng.randrange(200), hours=rng.choice([0, 1, 23])
        )
        if n in (204, 207):
            purchased_at = START_DATE + timedelta(days=201)
        due_at = (purchased_at + timedelta(days=10)).replace(hour=0)
        delivered_at = rng.choice(
            [None, *(due_at + timedelta(hours=h) for h in (-300, -1, 0, 900))]
        )
        if n % 41 != 1:
            customers.append(
                (
                    customer_id,
                    customer_key,
                    "00120",
                    rng.choice([" São Paulo", ""]),
                    None,
                )
            )
        if n % 37 != 2:
            estimated_delivery = due_at if n % 9 else None
            orders.append(
                (
                    order_id,
                    customer_id,
                    "sent",
                    purchased_at,
                    delivered_at,
                    estimated_delivery,
                )
            )
        for seq in range(1, 1 + rng.choice([0, 1, 1, 2, 2, 6])):
            product_id = rng.choice(
                ["p00", *rng.choices([*product_ids, "uncatalogued"], k=2)]
            )
            price = rng.choice([None, 0.0, 0.1, 19.99, rng.randrange(90_000) / 100])
            items.append(
                (
                    order_id,
                    seq,
                    product_id,
                    rng.choice("stu"),
                    purchased_at,
                    price,
                    -0.0,
                )
            )
        for seq in range(1, 1 + rng.choice([0, 1, 1, 3])):
            payments.append(
                (order_id, seq, rng.choice(["card", "Card ", None]), 1, 9.9)
            )
        for _ in range(rng.choice([0, 1, 1, 2])):
            score = rng.choice("12345")
            text = rng.choice(
                [None, COMMENTS[score], COMMENTS[score], rng.choice(EDGE_CASE_COMMENTS)]
            )
            answered_at = rng.choice(
                [None, *(purchased_at + timedelta(days=d) for d in (-99, 3, 120))]
            )
            score = rng.choice([score, score, score, rng.choice(EDGE_CASE_SCORES)])
            reviews.append(
                (
                    f"r{len(reviews) % 150}",
                    order_id,
                    score,
                    None,
                    text,
                    None,
                    answered_at,
                )
            )

    customers += [
        ("idle", "never ordered"),
        ("c-empty", "bought nothing"),
        ("c-all", "collector"),
    ]
    orders += [
        ("o-empty", "c-empty", "canceled", START_DATE + timedelta(microseconds=7)),
        ("o-all", "c-all", "sent", START_DATE),
        ("o-latest", "nobody", "sent", START_DATE + timedelta(days=203)),
    ]
    bulk_product_ids = [*product_ids[2:], "uncatalogued"]
    items += [
        ("o-all", n, product_id, "s", None, 1.0, 0.0)
        for n, product_id in enumerate(bulk_product_ids)
    ]
    return {
        "shop_customers": customers,
        "shop_orders": orders,
        "order_items": items + items[::9],
        "order_payments": payments + payments[::9],
        "order_reviews": reviews + reviews[::9],
    }


def _generate_requests(rng: random.Random) -> list[tuple]:
    known_keys = ["reseller", "collector", "bought nothing", *map(str, range(8))]
    invalid_keys = [None, "RESELLER", " reseller", "c003", "never ordered"]
    requests = [
        (endpoint, customer_key, top_n)
        for customer_key in known_keys + invalid_keys
        for endpoint, top_n in [
            ("segments", 3),
            ("health", None),
            *(("recommendations", n) for n in (None, 5, 1, 0, -1, 21, 2**31 - 1)),
        ]
    ]
    timestamps = [START_DATE + timedelta(hours=rng.randrange(99)) for _ in requests]
    records = [(n, timestamps[n], *request) for n, request in enumerate(requests)]
    return records + records[::7]


def format_csv(header: list[str], records: list, line_terminator: str = "\n") -> str:
    """Serialise a header and records to CSV text in the exporter's format."""
    lines = []
    for record in [header, *records]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return line_terminator.join(lines) + line_terminator


def _generate_exports(tables: dict[str, list]) -> list[tuple]:
    """Generate one clean export batch, plus malformed, misnamed, same-time and stale batches."""
    order_cols, payment_cols = (
        SOURCE_TABLES[name].names for name in ("shop_orders", "order_payments")
    )
    noon = "2024-01-05 12:00:00"
    timestamps = [
        "2023-02-30 00:00:00",
        "2024-01-05",
        "2024-01-05T12:00:00",
        "2024-01-05 24:00:00",
    ]
    timestamps += [
        "2024-01-05 12:00:60",
        f" {noon}",
        f"{noon}\n",
        "2024-02-29 23:59:59",
    ]
    numbers = [
        "1e3",
        "+1",
        " 1",
        "1.5",
        "-0",
        "007",
        "NaN",
        "1,5",
        "3000000000",
        "9" * 19,
        "٣",
    ]
    order_rows = [
        ["o000", "c000", status, noon, "", ""] for status in ("first", "second")
    ]
    clean = {
        f"{name}.csv": format_csv(schema.names, tables[name][:60], "\r\n")
        for name, schema in SOURCE_TABLES.items()
    }
    order_rows += [
        [f"t{n}", "c", "s", timestamp, "", ""] for n, timestamp in enumerate(timestamps)
    ]
    ragged_lines = f'\r\n\n"",c,s,{noon},,\nshort,c,s,{noon},\nlong,c,s,{noon},,,\n \n'
    payment_fields = [
        fields
        for n in numbers
        for fields in ([n, "", 1, 1], [1, "", n, 1], [1, "", 1, n])
    ]
    malformed = {
        "shop_orders.csv": f'\ufeff\n{format_csv(order_cols, order_rows)}{ragged_lines}new,"c,1",s,{noon},"",',
        "order_payments.csv": format_csv(
            payment_cols, [["o", *fields] for fields in payment_fields]
        ),
        "order_reviews.csv": format_csv(
            ["extra", *reversed(SOURCE_TABLES["order_reviews"].names)],
            [["x", noon, "", text, "", " 4", "o", "r"] for text in EDGE_CASE_COMMENTS]
            + [["x"]],
        ),
        "order_items.csv": ",".join(SOURCE_TABLES["order_items"].names),
        "products.csv": "product_id,Product_category_name\np,casa\n",
        "sellers.csv": None,
        "shop_customers.csv": "",
        "geolocation.csv": "lat,lng\n1,2\n",
    }
    misnamed = {
        "shop_orders.CSV": clean["shop_orders.csv"],
        "sellers.csv.tmp": "",
        "a.txt": "x",
    }
    stale = {
        "shop_orders.csv": format_csv(
            order_cols, [["o000", "c000", "stale", noon, noon, noon]]
        )
    }
    same_time = {
        "shop_orders.csv": format_csv(
            order_cols, [["new", "c", "same time", noon, noon, ""]]
        )
    }
    batches = [(1, clean), (3, malformed), (4, misnamed), (3, same_time), (2, stale)]
    files = [
        (batch_id, name, datetime(2024, 1, day), text)
        for batch_id, (day, batch) in enumerate(batches)
        for name, text in batch.items()
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def generate_edge_case_tables() -> dict[str, list]:
    """Generate all tables, with a third of orders on one customer and of items on one product."""
    rng = random.Random(7)
    products = _generate_products(rng)
    tables = {
        **_generate_order_tables(rng, [product[0] for product in products]),
        "products": products,
        "sellers": [
            ("s", "01000", "Rio", "RJ"),
            ("t", None, "", None),
            ("v", "0", "#x", " "),
        ],
        "category_translation": TRANSLATIONS,
        "api_requests": _generate_requests(rng),
    }
    return {**tables, "export_files": _generate_exports(tables)}
