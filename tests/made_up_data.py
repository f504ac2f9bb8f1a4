"""Generate synthetic test datasets, including deliberately malformed values."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_basket_json

ID = pa.int64()
TEXT = pa.string()
NUMBER = pa.float64()
TIME, DAY = pa.timestamp("us"), pa.date32()
ORDER_FIELDS = dict(
    customerid=ID, employeeid=ID, orderdate=TEXT, shipperid=ID, products=TEXT
)
INGESTION_FIELDS = dict(ingestion_ts=TEXT, ingestion_date=DAY)
SCHEMAS = {
    "order_export": dict(file_name=TEXT, line_no=ID, **ORDER_FIELDS),
    "product_export": dict(
        productid=ID,
        productname=TEXT,
        suppliersid=ID,
        categoryid=ID,
        unit=TEXT,
        price=TEXT,
    ),
    "order_snapshots": dict(
        orderid=ID, **(ORDER_FIELDS | {"orderdate": TIME}), **INGESTION_FIELDS
    ),
    "product_snapshots": dict(
        productid=ID, productname=TEXT, price=pa.decimal128(18, 4), **INGESTION_FIELDS
    ),
    "delivery_runs": dict(run_id=ID, run_ts=TIME),
    "delivery_lines": dict(
        run_id=ID, dataset=TEXT, file_name=TEXT, line_no=ID, line_text=TEXT
    ),
    "orders": dict(o_orderkey=ID, o_custkey=ID, o_orderdate=TIME),
    "lineitem": dict(l_orderkey=ID, l_partkey=ID, l_quantity=NUMBER),
    "part": dict(p_partkey=ID, p_name=TEXT, p_retailprice=NUMBER),
}

LARGE_ID = 2**40
PRODUCT_IDS = [*range(-1, 40), LARGE_ID]
FILE_NAMES = [
    "b.csv",
    "B.csv",
    "a b+%.csv",
    "a",
    "a/c.csv",
    "_x.csv",
    "￮.csv",
    "\U0001f69a.csv",
    "",
]
PRODUCT_NAMES = [
    "Tea",
    "tea",
    " padded ",
    'say "hi", ok',
    "back\\",
    "Crème 冷",
    "NA",
    "",
    None,
    "#1",
    '"',
]
MULTILINE_NAMES = [
    "two\nlines",
    "dos\r\nline",
    "mac\rline",
    "ends\n",
    '"\n\n"',
    "x" * 40_000,
]
PRICES = [
    "0",
    "1.5",
    " 2.2 ",
    "1e2",
    ".5",
    "3.",
    "0.00005",
    "-4.12345",
    "7.77777",
    "N/A",
    "",
    None,
]
BAD_PRICES = ["12,50", "on request", "1e14", "Infinity", "1.5d"]
TIME_SUFFIXES = [
    "",
    "",
    "",
    " 02:30:00",
    "T23:59:59.9999999-05:00",
    "T00:00:01Z",
    " 12:00:00.25+14:00 ",
]
BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-5",
    "03/04/2024",
    "2024-01-05 24:00:00",
    "2024-01-05Z",
]
UNUSUAL_BASKETS = [
    "[]",
    "{}",
    '""',
    "see paper form",
    "[{}]",
    '[{"ProductID": 1, "Quantity": 2}] ok',
    '[{"ProductID": 1, "Quantity": 2},]',
    '[{"ProductID": 1, "Quantity": 2, "Note": "it\'s"}]',
    '[{"ProductID": 1, "ProductID": 2}]',
    "[{'Quantity': ' +3 ', 'ProductID': 2}, {'ProductID': null, 'Quantity': true}]",
    ' [{"ProductID": 3.0, "Quantity": -2.9, "Was": {"ProductID": 9}}, {"productid": 4}] ',
]
MULTILINE_BASKET = '[\r\n  {"ProductID": 5,\n\n   "Quantity": 1}\n]'
FAULTY_BASKETS = [None, "NA", "5", "[1]", "[null]", '{"a": 1}', '[{"Quantity": null}]']


def write(data_dir, **tables):
    """Write each table's tuples to Parquet in ``data_dir``. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_order(rng, faults, line_breaks=True):
    customer = rng.choice([7, 7, 7, None, LARGE_ID, *rng.sample(range(30), 5)])
    # The date range covers a leap day, a year boundary and a daylight saving time gap.
    day = date(2024, 3, 10) + timedelta(
        days=rng.choice([0, -10, *rng.sample(range(-440, 60), 4)])
    )
    group_start = rng.randrange(0, len(PRODUCT_IDS), 6)
    products = rng.choices(
        [1, *PRODUCT_IDS[group_start : group_start + 6]], k=rng.randint(1, 6)
    )
    basket_json = make_basket_json(
        *((product, rng.randint(-2, 9)) for product in products)
    )
    if rng.random() < 0.15:
        basket_json = rng.choice(
            UNUSUAL_BASKETS + [MULTILINE_BASKET] * line_breaks + FAULTY_BASKETS * faults
        )
    order_date = (
        rng.choice(BAD_DATES)
        if faults and rng.random() < 0.05
        else f"{day}{rng.choice(TIME_SUFFIXES)}"
    )
    return (
        customer,
        rng.choice([1, 2, None]),
        order_date,
        rng.choice([1, 2, None]),
        basket_json,
    )


def _generate_catalogue(rng, faults, line_breaks=True):
    return [
        (
            product,
            rng.choice(PRODUCT_NAMES + MULTILINE_NAMES * line_breaks),
            rng.choice([1, 2, 3, None]),
            rng.choice([1, 2, None]),
            rng.choice(["6 tubs of 180 g", "0 jars", "each", None]),
            rng.choice(PRICES + BAD_PRICES * faults),
        )
        for product in [1, 1, 1, None, None, 999, 999, *rng.choices(PRODUCT_IDS, k=60)]
    ]


def _generate_order_snapshots(rng):
    orders = [_generate_order(rng, faults=False) for _ in range(60)]
    orders += [orders[0]] * 30
    for day in [
        date(2024, 3, 1),
        date(2024, 11, 30),
        date(2024, 12, 1),
        date(2024, 12, 9),
    ]:
        snapshot = rng.sample(orders, 80)
        if day == date(2024, 12, 1):
            snapshot += [
                (*orders[1][:4], basket_json) for basket_json in FAULTY_BASKETS
            ]
        for order_id, (
            customer,
            employee,
            order_date,
            shipper,
            basket_json,
        ) in enumerate(snapshot, 1):
            order_date = datetime.fromisoformat(order_date.strip()).replace(tzinfo=None)
            yield order_id, customer, employee, order_date, shipper, basket_json, f"{day}T00:00:00+00:00", day


def _generate_product_snapshots(rng):
    days = ["2024-03-10", "2024-04-01", "2024-04-09", "2024-12-01", "2025-01-01"]
    for day in map(date.fromisoformat, days):
        for product in [None, *rng.choices(PRODUCT_IDS, k=70)]:
            price = rng.choice(
                [None, Decimal(0), Decimal("1.2345"), *[Decimal("9.5")] * 3]
            )
            name = rng.choice(["a", "a", "a", "É", None])
            yield product, name, price, f"{day}T00:00:00+00:00", day


def _generate_delivery_files(rng):
    def make_orders_csv(faults=False):
        records = [
            format_csv_line(_generate_order(rng, faults, line_breaks=False))
            for _ in range(40)
        ]
        return [
            "",
            "CustomerID,EmployeeID,OrderDate,ShipperID,products",
            "",
            *records,
            "",
        ]

    def make_products_csv(faults=False):
        records = _generate_catalogue(rng, faults, line_breaks=False)
        header = "ProductID,ProductName,SuppliersID,CategoryID,Unit,Price"
        return [header, *(format_csv_line(record, csv.QUOTE_ALL) for record in records)]

    reordered_csv = [
        "OrderID,products,OrderDate,OrderDate,Sales.Channel",
        "9,[],2024-01-01,never",
    ]
    bad_ids_csv = [
        "OrderDate,CustomerID",
        "2024-01-01, +5 ",
        "2024-01-01,1.5",
        "2024-01-01,1,",
    ]
    return {
        8: {"products": [make_products_csv()]},
        1: {
            "orders": [make_orders_csv(), reordered_csv, [""], make_orders_csv()],
            "products": [make_products_csv(), make_products_csv()],
        },
        2: {
            "orders": [[*make_orders_csv(faults=True), " ", ",,,,,,,"]],
            "products": [make_products_csv(faults=True)],
        },
        -3: {"orders": [make_orders_csv()], "notes": [["ignored"]]},
        4: {"orders": [["OrderDate", "2024-01-01"]], "products": [make_products_csv()]},
        5: {
            "orders": [make_orders_csv()],
            "products": [["productname,Price", "a,1"], ["ProductID"]],
        },
        6: {"orders": [make_orders_csv()], "products": [[""]]},
        LARGE_ID: {"orders": [[*bad_ids_csv, f"2024-01-01,{2**63}"]]},
        7: {"orders": [["", ""]]},
        9: {},
        99: {"orders": [make_orders_csv()]},
    }


def generate_edge_case_tables(faults=True, seed=1):
    """Generate small tables with hot keys and edge cases. ``faults`` adds invalid export rows."""
    rng = random.Random(seed)
    orders = [_generate_order(rng, faults) for _ in range(600)]
    orders += [orders[0]] * 200 + rng.choices(orders, k=40)
    orders += [
        (
            11,
            1,
            "2024-01-05",
            1,
            make_basket_json(*((product, 1) for product in range(-1, 700))),
        )
    ]
    line_nos = rng.sample([-5, 0, LARGE_ID, *range(1, 60_000, 71)], len(orders))
    catalogue = _generate_catalogue(rng, faults)
    files_by_run = _generate_delivery_files(rng)
    numbers = [1.0, 2.9, -2.9, 0.00005, 1234.56785, None, float("nan"), float("inf")]
    return {
        "order_export": [
            (rng.choice(FILE_NAMES + FILE_NAMES[:1] * 4), line_no, *order)
            for line_no, order in zip(line_nos, orders)
        ],
        "product_export": catalogue + catalogue[-3:],
        "order_snapshots": list(_generate_order_snapshots(rng)),
        "product_snapshots": list(_generate_product_snapshots(rng)),
        "delivery_runs": [
            (run_id, datetime(2024, 3, 10, 2, 30) + timedelta(hours=12 * (i // 2)))
            for i, run_id in enumerate(list(files_by_run)[:-1])
        ],
        "delivery_lines": [
            (run_id, dataset, name, 5000 * i - 1, text)
            for run_id, datasets in files_by_run.items()
            for dataset, files in datasets.items()
            for name, lines in zip(rng.sample(FILE_NAMES, len(files)), files)
            for i, text in enumerate(lines)
        ],
        "orders": [
            (key, 1, datetime(2024, 1, 1 + key % 5, 23) if key else None)
            for key in range(30)
        ],
        "lineitem": [
            (
                rng.choice([3, rng.randrange(-2, 25)]),
                rng.choice([None, *range(10)]),
                rng.choice(numbers),
            )
            for _ in range(300)
        ],
        "part": [(key, "part", price) for key, price in enumerate(numbers)],
    }
