"""A small e-commerce test dataset in which nearly every row is an edge case.

All people, addresses and malformed lines are synthetic.
"""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from orderlake import schemas
from tests.frames import create_arrow_table

NAN, INF = float("nan"), float("inf")
MAX_LONG_ID = 2**63 - 1

_SCHEMAS = {
    **{f"raw_{table}": schema for table, schema in schemas.RAW_SCHEMAS.items()},
    **{f"outlet_{table}": schema for table, schema in schemas.RAW_SCHEMAS.items()},
    "order_updates": schemas.ORDER_UPDATES_SCHEMA,
    "customer_versions": schemas.CUSTOMER_VERSIONS_SCHEMA,
    "fact_archive": schemas.FACT_SCHEMA,
    "landed_lines": schemas.LANDED_LINES_SCHEMA,
}

CUSTOMERS = [
    (1, " Ada ", " Stone ", " ADA@Shop.Example ", " Veloria ", " Giza ", "2022-01-15"),
    (1, " Ada ", " Stone ", " ADA@Shop.Example ", " Veloria ", " Giza ", "2022-01-15"),
    (2, "Bo", None, "", None, "", "2025-06-30"),
    (3, "Cy", "Reed", "cy@shop.example", "Veloria", "Jed", "2025-07-01"),
    (4, "Di", "Lane", "di@shop.example", "UMT", "Dub", "2023-02-30"),
    (4, "Di", "Lane", "di@shop.example", "UMT", "Dub", "2023-03-01"),
    (None, "No", "Key", "none@shop.example", "UMT", "Doh", "2021-05-05"),
    (
        5,
        "\tÉd",
        'Moss, "Jr."\\',
        "ÉD@SHOP.EXAMPLE",
        "Orr/Tamm Isles",
        "Line\nbreak\r\n",
        "2024-02-29",
    ),
    (5, None, "Moss", "ed@shop.example", "UMT", "Riy", "2023-03-03"),
    (6, "  ", None, " ", "  ", " ", "2020-12-31"),
    (7, "～", "Wide", "ada@shop.example", "veloria", "Giza", "2021-01-01"),
    (7, "\U0001f600", "Wide", "x@shop.example", "UMT", "Giza", "2021-01-01"),
    (8, None, None, None, "007", None, "2021-1-1"),
    (9, "Idle", "One", "none@shop.example", "São Tervin", "Far", "2021-06-01"),
    (10, "Idle", "Two", "none@shop.example", "100% =#", "Far", "2021-06-02"),
    (-MAX_LONG_ID, None, None, None, "007", None, "2021-01-01"),
]

PRODUCTS = [
    (10, "Lamp, tall", " Home ", 20.0, 5),
    (10, "Lamp, tall", " Home ", NAN, 5),
    (11, "Ball", None, 8.5, -3),
    (12, "Free gift", "Books", 0.0, 1),
    (12, "Free gift", "Books", -0.0, 1),
    (13, "No price", "Books", None, 1),
    (14, None, "  ", 5.0, None),
    (15, "Endless", "Home", INF, 1),
    (16, "", "", 0.001, 2**31 - 1),
    (17, " Desk LAMP ", "home", 1e7, 0),
    (18, "Unsold lamp", "Home", 3.0, 9),
    (None, "Stray", "Home", NAN, 1),
]

ORDERS = [
    (100, 1, "2024-12-31 23:59:59.9", " COMPLETED ", " Qatar"),
    (101, 2, "2025-01-01 00:00:00.0", "cancelled", None),
    (102, 5, "2025-01-01 10:30:00.0", "", ""),
    (103, 3, "2025-02-01 08:00:00.0", "shipped\t", "UMT"),
    (104, 1, "2025-06-30 12:00:00.1", "pending", "Veloria"),
    (105, 1, "2025-03-01 09:00:00", "pending", "Veloria"),
    (106, None, "2025-03-02 09:00:00.0", "pending", "Veloria"),
    (107, 99, "2025-03-03 09:00:00.0", "completed", "UMT"),
    (108, 1, "2025-06-30 12:00:00.0", "  ", "Veloria"),
    (109, 6, "2025-04-01 12:00:00.0", "shipped", "  "),
    (110, 7, "2025-04-01 12:00:00.1", "pending", "Veloria"),
    (110, 7, "2025-04-01 12:10:00.1", "pending", "Veloria"),
    (111, 7, "2025-04-01 12:40:00.1", None, "Veloria"),
    (112, 7, "2025-04-01 13:10:00.2", "completed", "Veloria"),
    (113, 1, "2025-06-30 12:00:00.0", "completed", "Veloria"),
    (113, 1, "2025-06-30 12:00:00.0", "completed", "Veloria"),
    (114, 1, "2025-02-01 24:00:00.0", "completed", "Veloria"),
    (115, 1, "2025-02-01 10:00:00.0\n", "completed", "Veloria"),
    (116, 10, "2025-02-01 10:00:00.0", "completed", "Veloria"),
    (MAX_LONG_ID, -MAX_LONG_ID, "2020-02-29 00:00:00.0", "completed", "007"),
    (None, 1, "2025-01-05 00:00:00.0", "completed", "Veloria"),
]

ORDER_ITEMS = [
    (1, 100, 10, 2, 19.99),
    (1, 100, 10, 2, 19.99),
    (2, 100, 10, 1, 19.99),
    (3, 101, 11, 3, 3.35),
    (4, 102, 14, 2, 5.0),
    (5, 103, 10, 1, 20.0),
    (6, 100, 12, 1, 4.0),
    (7, 100, 14, 0, 5.0),
    (8, 100, 14, 1, -5.0),
    (9, None, 14, 1, 5.0),
    (10, 104, 14, 1, 5.0),
    (11, 109, 10, 1, 1.005),
    (12, 110, 16, 1, 0.001),
    (13, MAX_LONG_ID, 17, 2**31 - 1, 1000.01),
    (14, 108, 10, 1, NAN),
    (15, 108, 10, 1, INF),
    (16, 111, 10, 5, 2.0),
    (16, 111, 10, -1, 2.0),
    (17, 112, 11, 1, None),
    (17, 112, 11, 1, NAN),
    (17, 112, 11, 1, 9.0),
    (18, 113, 11, 4, 7.5),
    (18, 108, 11, 4, 7.5),
    (19, 200, 10, 1, 30.0),
    (20, 107, 10, 1, 1.0),
    (21, 116, 999, 1, 1.0),
    (22, 100, None, None, 1.0),
    (None, 100, 10, 1, 1.0),
]

PAYMENTS = [
    (1, 100, "cash", " PAID ", "2025-01-01 23:59:59.9", 63.97),
    (2, 101, "wallet", None, "not set", -1.0),
    (3, None, "cash", "paid", "2025-01-02 00:00:00.0", 5.0),
    (4, 999, " Cash ", "refunded", "2030-01-01 00:00:00.0", None),
    (5, 102, "", "paid", "2025-01-01 10:30:00.0", 5.005),
    (5, 102, "", "failed", "2025-01-01 12:00:00.0", NAN),
    (6, 102, None, "paid", "2025-01-02 10:30:00.1", 1e9),
    (7, 103, "  ", "refunded", "2025-02-01 06:00:00.0", 20.0),
    (8, 109, "cash", "paid", "2025-04-01 11:59:59.9", -0.005),
    (9, 110, "cash", "paid", "2025-04-01 12:05:00.0", INF),
    (9, 110, "cash", "paid", "2025-04-01 12:05:00.0", INF),
    (None, 100, "cash", "paid", "2025-01-01 00:00:00.0", 1.0),
]

_EARLY = datetime(2025, 7, 1)
_LATE = datetime(2025, 7, 12)
ORDER_UPDATES = [
    (1, 100, 1, "2024-12-31 23:59:59.9", "Shipped", "Qatar", _LATE),
    (2, 100, 1, "2025-05-05 05:05:05.5", "cancelled", "Qatar", _EARLY),
    (3, 102, 9, "2025-01-03 10:30:00.0", "", "", _EARLY),
    (3, 102, 9, "2025-01-03 10:30:00.0", "", "", _EARLY),
    (4, 200, 2, "2025-05-01 00:00:00.0", "pending", None, _LATE),
    (5, 200, 1, "2025-05-01 00:00:00.0", "completed", None, _LATE),
    (6, 101, None, "2025-01-01 00:00:00.0", "completed", None, _LATE),
    (7, 109, 99, "2025-04-01 12:00:00.0", "shipped", "UMT", _EARLY),
    (8, None, 1, "2025-04-01 12:00:00.0", "shipped", "UMT", _EARLY),
    (9, 105, 1, "2025-03-01 09:00:00.0", "  ", "UMT", _LATE),
]


def _make_customer_version(version_id, customer_id, email, country, extracted_at):
    return (
        version_id,
        customer_id,
        "Any",
        "Name",
        email,
        country,
        None,
        "not checked",
        extracted_at,
    )


CUSTOMER_VERSIONS = [
    _make_customer_version(1, 1, "A@shop.example", "UMT", datetime(2024, 1, 1)),
    _make_customer_version(
        2, 1, " a@shop.example", " UMT ", datetime(2024, 1, 1, 0, 10)
    ),
    _make_customer_version(4, 1, None, "", datetime(2024, 6, 1)),
    _make_customer_version(3, 1, "b@shop.example", "Ondaresh", datetime(2024, 6, 1)),
    _make_customer_version(5, 1, "", None, datetime(2024, 7, 1)),
    _make_customer_version(6, 1, "a@shop.example", "UMT", datetime(2025, 6, 30, 12)),
    _make_customer_version(6, 1, "a@shop.example", "UMT", datetime(2025, 6, 30, 12)),
    _make_customer_version(7, None, "a@shop.example", "UMT", datetime(2024, 1, 1)),
    _make_customer_version(8, 7, None, "  ", datetime(2025, 4, 1, 13)),
    _make_customer_version(9, 404, None, None, datetime(2025, 4, 1, 13)),
]

FACT_ARCHIVE = [
    (
        1,
        1,
        10,
        datetime(2022, 1, 31, 23, 59),
        2,
        5.0,
        10.0,
        "Home",
        "completed",
        "Veloria",
    ),
    (
        1,
        1,
        10,
        datetime(2022, 1, 31, 23, 59),
        2,
        5.0,
        10.0,
        "Home",
        "completed",
        "Veloria",
    ),
    (2, 2, 10, datetime(2022, 3, 1), 1, 1.0, 1.005, "Home", "completed", "Veloria"),
    (3, None, None, datetime(2023, 1, 1), -1, -2.0, 2.0, "Home", None, ""),
    (
        None,
        7,
        None,
        datetime(2025, 4, 2),
        None,
        1.0,
        0.01,
        None,
        "completed",
        "Veloria",
    ),
    (None, 7, None, datetime(2025, 5, 2), 0, 0.0, 0.02, None, "completed", None),
    (101, 5, 11, datetime(2025, 1, 9), 1, 3.0, 3.0, "", "completed", "Veloria"),
    (4, 5, 11, None, 1, 3.0, 0.0, "", "", "Orr/Tamm Isles"),
    (5, 6, 11, datetime(2052, 1, 1), 1, 3.0, 3.0, "home", "completed", " veloria "),
    (6, 6, 11, datetime(2021, 1, 1), 1, 3.0, NAN, "Home", "completed", "Veloria"),
    (7, 6, 11, datetime(2021, 1, 1), 1, INF, INF, "Home", "completed", "Veloria"),
    (
        8,
        6,
        11,
        datetime(2025, 6, 30, 12),
        None,
        None,
        0.009,
        "Home",
        "completed",
        "São Tervin",
    ),
]

_LINES_BY_FILE = {
    ("customers", "11111111-1111-4111-8111-111111111111"): [
        "customer_id,first_name,last_name,email,country,city,signup_date",
        '1, Ada ,"Stone, \\"Jr.\\"",ada@shop.example,São Tervin,"",2022-01-15',
        "2,Bo",
        "",
        ",,,,,,",
    ],
    ("products", "22222222-2222-4222-8222-222222222222"): [
        '10,"Lamp, tall",Home,20.00,5',
        '11,Ball,,"8,50",2147483648',
        '"12",Cable,Home,"+5",-0,',
        "13,Plug,Home,1.5,2.5",
        "   ",
    ],
    ("orders", "33333333-3333-4333-8333-333333333333"): [
        "100,1,2024-12-31 23:59:59.0,completed,UMT",
        "9223372036854775808,1,2024-12-31 23:59:59.0,completed,UMT",
        "101,n/a,2024-12-31 23:59:59.0,completed,UMT",
    ],
    ("order_items", "44444444-4444-4444-8444-444444444444"): [
        "1,100,10,2,19.99",
        "2,100,12,1,4,web",
        "3,100,10,1,$4",
    ],
    ("order_items", "55555555-5555-4555-8555-555555555555"): ["1,100,10,2,19.99"],
    ("Orders", "66666666-6666-4666-8666-666666666666"): [
        "",
        "100,1,2024-12-31 23:59:59.0,completed,UMT",
    ],
}
LANDED_LINES = [
    (line_id, table, file, _EARLY, text)
    for line_id, (table, file, text) in enumerate(
        (*file, text) for file, texts in _LINES_BY_FILE.items() for text in texts
    )
]

# Source tables from which the landed lines were extracted.
OUTLET_TABLES = {
    "customers": [
        (
            1,
            " Ada ",
            'Stone, "Jr."',
            "ada@shop.example",
            "São Tervin",
            "",
            "2022-01-15",
        ),
        (2, "Bo", "Reed", None, None, None, "2022-01-16"),
        (None, "No", "Key", None, None, None, None),
    ],
    "products": [
        (10, "Lamp, tall", "Home", 20.0, 5),
        (11, "Ball", None, NAN, None),
        (12, "cable", "Home", INF, 0),
    ],
    "orders": [(100, 1, "2024-12-31 23:59:59.0", "completed", "UMT")] * 2
    + [(-MAX_LONG_ID, None, None, None, None)],
    "order_items": [(1, 100, 10, 2, 19.99), (2, 100, 12, 1, 4.01)],
    "payments": [(MAX_LONG_ID, 100, "cash", "paid", None, -0.0)],
}

TABLES = {
    "raw_customers": CUSTOMERS,
    "raw_products": PRODUCTS,
    "raw_orders": ORDERS,
    "raw_order_items": ORDER_ITEMS,
    "raw_payments": PAYMENTS,
    "order_updates": ORDER_UPDATES,
    "customer_versions": CUSTOMER_VERSIONS,
    "fact_archive": FACT_ARCHIVE,
    "landed_lines": LANDED_LINES,
    **{f"outlet_{table}": rows for table, rows in OUTLET_TABLES.items()},
}


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to `folder` as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema, zoned=False),
            folder / f"{name}.parquet",
        )
    return str(folder)
