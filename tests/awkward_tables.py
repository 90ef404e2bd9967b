"""Small edge-case tables with frequent nulls, ties, duplicates and unusual strings.

All names, addresses, phone numbers and malformed lines are synthetic. Values are sampled from
short lists so that collisions are common.
"""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from orderlens.schema import ORDER_COLUMNS
from tests import support

LONG_NAME = 'Panel 32", "wide"\\\r\n' * 300
PRODUCTS = [
    "Mouse",
    "Mouse",
    "Mouse",
    "Café Lamp",
    "Cafe\u0301 Lamp",
    "Hub, 7-port",
    "mouse ",
]
PRODUCTS += ["Mose", "", "\U0001f5b1", "\uff2d", LONG_NAME, None]
CUSTOMERS = ["C1"] * 8 + [f"C{n}" for n in range(2, 14)] + ["c1", " C2", "", "É", None]
REGIONS = ["North", "North", "South", "Süd", "north", "", "  ", None]
STATUSES = [
    "Completed",
    "Cancelled",
    "Pending",
    " CANCELLED ",
    "pending\t",
    "On Hold",
    "",
    None,
]
QUANTITIES = [1, 1, 1, 1, 2, 2, 3, 3_000_000_000, 0, -1, -2, None]
PRICES = ["10.00"] * 8 + [
    "10.01",
    "2.50",
    "11.01",
    "8.99",
    "9999999999.99",
    "0",
    "-1",
    None,
]
DISCOUNTS = ["0", "0", "0.25", "0.30", "0.50", "1", "1.50", "-0.10", None]
DAYS = [
    date(2024, 6, 24) + timedelta(n)
    for n in (0, 0, 1, 3, 6, 7, 10, 14, 27, 28, 34, 99, 105)
]
DAYS += [
    date(2023, 6, 30),
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(1999, 1, 1),
    None,
]

# A transaction whose clean row has no date, its dated duplicate, and the same purchase a day later.
UNDATED_FIRST_ROW = [
    support.order(3001, order_id="A", customer_id="C99", order_date=None),
    support.order(3002, order_id="A", customer_id="C99", order_date=date(2024, 1, 15)),
    support.order(3003, order_id="B", customer_id="C99", order_date=date(2024, 1, 16)),
]

BROKEN_LINES = [
    None,
    "",
    " ",
    "ORDER_id,anything",
    " order_id,is,not,a,header,,,,",
    ",,,,,,,,",
    '"","","","","","","","",""',
    "A,2024-01-01,C1,Mouse,North,1,1.00,0.10",
    "A,2024-01-01,C1,Mouse,North,1,1.00,0.10,Completed,",
    'A,2024-01-01,C1,"Mouse,North,1,1.00,0.10,Completed',
    'A,2024-01-01,C1,Mo"use,North,1,1.00,0.10,Completed',
    'A,2024-01-01,C1,"Mouse" ,North,1,1.00,0.10,Completed',
    '#A,2024-02-29,NaN,"a\\""b\x00", North ,"007",NaN,"NaN",null',
    *(
        f"A,{day},C1,Mouse,,1,1,0,x"
        for day in ("2023-02-29", "2024-1-01", "2024", "0000-01-01")
    ),
    *(
        f"A,,C1,Mouse,,{n},1,0,x"
        for n in (2**63, -(2**63), "+1", "1.0", " 1", "\u0661", "NaN")
    ),
    *(
        f"A,,C1,Mouse,North,1,{p},0,x"
        for p in ("1.", ".5", "1.500", "1e2", "$1", 10**10, "nan")
    ),
    *(f"A,,C1,Mouse,North,1,1.0,{d},x" for d in ("9.99", "10", "-9.99", "-0", '"0\n"')),
]

RULES = [
    ("row_id", "gt", "50", None),
    ("order_date", "is_null", None, None),
    ("order_date", "lt", "1", None),
    ("quantity", "le", "1.50", None),
    ("quantity", "eq", None, None),
    ("quantity", "longer_than", "1", None),
    ("quantity", "not_in", None, ["1"]),
    ("discount", "eq", "0.30", None),
    ("unit_price", "lt", "0", None),
    ("unit_price", "between", "0", None),
    ("product", "longer_than", "1.50", None),
    ("product", "longer_than", None, None),
    ("status", "not_in", None, ["Completed", None, "it's"]),
    ("status", "not_in", None, []),
    ("status", "not_in", None, None),
    ("status", "gt", "2", None),
    ("Status", "is_null", None, None),
    ("no.such`column", "is_null", None, None),
]


def build_tables(seed=7):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    raw_orders = _generate_raw_orders(rng)
    row_ids = [row["row_id"] for row in raw_orders]
    return {
        "raw_orders": raw_orders,
        "order_feed": _generate_feed(rng),
        "order_file_lines": _generate_file_lines(rng),
        "order_corrections": _generate_corrections(rng, raw_orders),
        "crm_orders": [
            {"order_id": _random_order_id(rng), "customer_id": rng.choice(CUSTOMERS)}
            for _ in range(300)
        ],
        "crm_accounts": [_random_account(rng, record_id) for record_id in range(90)],
        "billing_reviews": [
            _random_review(rng, review_id, row_ids) for review_id in range(200)
        ],
        "price_list": [
            {"product": product, "list_price": Decimal(price)}
            for product, price in [
                ("Mouse", 10),
                ("Café Lamp", 3),
                ("", 0),
                ("Unsold", 5),
            ]
        ],
        "postal_zones": [
            {"postal_prefix": prefix, "region": region}
            for prefix, region in [
                ("12", "North"),
                ("123", "South"),
                ("1234", "West"),
                ("9", ""),
            ]
        ],
        "quality_rules": [
            _make_rule(rng, index, *rule) for index, rule in enumerate(RULES)
        ],
        **_generate_warehouse_tables(rng),
        "desk_orders": [
            {"row_id": 4000 + n, **order} for n, order in enumerate(_orders(rng, 50))
        ],
    }


def _decimal(text):
    return None if text is None else Decimal(text)


def _random_order_id(rng):
    return rng.choice([None, "", "O0", *[f"O{rng.randrange(400)}"] * 12])


def _random_order(rng):
    return {
        "order_id": _random_order_id(rng),
        "order_date": rng.choice(DAYS),
        "customer_id": rng.choice(CUSTOMERS),
        "product": rng.choice(PRODUCTS),
        "region": rng.choice(REGIONS),
        "quantity": rng.choice(QUANTITIES),
        "unit_price": _decimal(rng.choice(PRICES)),
        "discount": _decimal(rng.choice(DISCOUNTS)),
        "status": rng.choice(STATUSES),
    }


def _orders(rng, count):
    """Generate orders, about a third of which are duplicates with up to two columns changed."""
    orders = []
    while len(orders) < count:
        order = _random_order(rng)
        if orders and rng.random() < 0.35:
            changed_columns = rng.sample(ORDER_COLUMNS, rng.randrange(3))
            order = {
                **rng.choice(orders),
                **{name: order[name] for name in changed_columns},
            }
        # The largest quantity and the largest price both occur, but never in the same row.
        if (order["quantity"] or 0) * (order["unit_price"] or 0) < 10**12:
            orders.append(order)
    return orders


def _generate_raw_orders(rng):
    row_ids = rng.sample(range(-50, 3000), 700)
    rows = [
        {"row_id": row_id, **order} for row_id, order in zip(row_ids, _orders(rng, 700))
    ]
    return rows[: -len(UNDATED_FIRST_ROW)] + UNDATED_FIRST_ROW


def _with_redeliveries(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_feed(rng):
    edge_prices = [
        math.nan,
        math.inf,
        -math.inf,
        1e10,
        9999999999.995,
        2.675,
        2.665,
        -0.0,
        0.004,
    ]
    edge_discounts = [math.nan, -10.0, 9.995, 0.125, 0.10000000149011612, 1e300]
    messages = []
    for message_id, order in zip(rng.sample(range(1000), 400), _orders(rng, 400)):
        # These timestamps span a European DST transition, which must not affect the results.
        sent_at = datetime(2024, 3, 30, 2, 30) + timedelta(
            hours=rng.choice([0, 0, 1, 21.5, 24, 24, 48, 2208]),
            microseconds=rng.choice([0, 0, 1]),
        )
        ordered_at = sent_at - timedelta(
            days=rng.choice([-1, 0, 7, 7, 8, 90]), hours=2.5
        )
        message = {
            **order,
            "message_id": message_id,
            "sent_at": sent_at,
            "channel": rng.choice(["web", "web", "", None]),
            "order_date": order["order_date"] and ordered_at,
        }
        for name, edge_cases in (
            ("unit_price", edge_prices),
            ("discount", edge_discounts),
        ):
            if order[name] is not None:
                message[name] = (
                    rng.choice(edge_cases) if rng.random() < 0.2 else float(order[name])
                )
        messages.append(message)
    return _with_redeliveries(rng, messages)


def _generate_file_lines(rng):
    texts = list(BROKEN_LINES)
    for order in _orders(rng, 150):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(order.values())
        texts.append(buffer.getvalue().removesuffix("\r\n"))
    lines = [(rng.choice(["a.csv", "b.csv"]), text) for text in texts]
    lines += [
        ("headers.csv", "order_id,order_date"),
        ("blank.csv", None),
        ("junk.csv", "?"),
    ]
    lines += [
        ("just_passes.csv", f"P{n},,C1,Mouse,North,1,1.5,,") for n in (1, 2, 3, 4)
    ]
    lines += [("just_passes.csv", "P4,,C1,Mouse,South,01,1.50,,")]
    return [
        {"line_id": line_id, "file_name": file_name, "line_text": text}
        for line_id, (file_name, text) in enumerate(lines)
    ]


def _generate_corrections(rng, raw_orders):
    corrections = []
    for correction_id in range(300):
        target = rng.choice(raw_orders[:250])
        change_type = rng.choice(
            ["upsert"] * 5 + ["delete"] * 3 + ["Upsert", "draft", None]
        )
        corrected = {**target, "status": "Fixed"}
        values = rng.choice(
            [target, corrected, rng.choice(raw_orders), _random_order(rng)]
        )
        corrections.append(
            {
                **({} if change_type == "delete" else values),
                "correction_id": correction_id,
                "row_id": rng.choice(
                    [target["row_id"]] * 5 + [-100 - rng.randrange(20)]
                ),
                "issued_at": datetime(2025, 1, rng.randint(1, 3)),
                "change_type": change_type,
            }
        )
    return _with_redeliveries(rng, corrections)


def _random_account(rng, record_id):
    number = rng.randrange(30)
    emails = [f"a{number}@x.example", f" A{number}@X.example", "n/a", "", None, None]
    emails += [f"É{number % 2}@x.example", f"é{number % 2}@x.example"]
    phones = [
        f"+999 100{number:02}",
        f"(999) 1-00{number:02}",
        "000-0000",
        "n/a",
        None,
        None,
    ]
    return {
        "record_id": record_id,
        "customer_id": rng.choice(
            [rng.choice(CUSTOMERS) or "", f"K{rng.randrange(200)}"]
        ),
        "valid_from": rng.choice(DAYS),
        "account_name": f"Firm {number}" if number % 5 else None,
        "email": rng.choice(emails),
        "phone": rng.choice(phones),
        "postal_code": rng.choice(
            ["12345", " 12399 ", "12", "1", "\t12345", "90000", "555", None]
        ),
    }


def _random_review(rng, review_id, row_ids):
    return {
        "review_id": review_id,
        "row_id": rng.choice([*row_ids[:150], 9999]),
        "reviewed_at": datetime(2024, 7, 1)
        + timedelta(seconds=rng.choice([-9, -1, 0, 1])),
        "double_billed": rng.choice([0, 1, None]),
    }


def _make_rule(rng, index, column, comparison, threshold, allowed_values):
    return {
        "rule_name": f"rule `{index}`.",
        "column_name": column,
        "comparison": comparison,
        "threshold": _decimal(threshold),
        "allowed_values": allowed_values,
        "severity": rng.choice(["HIGH", "MEDIUM", "LOW", "high"]),
        "impact": rng.choice(["Some harm", None]),
        "advice": None,
    }


def _generate_warehouse_tables(rng):
    def foreign_key(count):
        return rng.choice([*range(count + 1), None])

    return {
        "region": [
            {"r_regionkey": key, "r_name": name}
            for key, name in enumerate(["A", "B", None])
        ],
        "nation": [{"n_nationkey": key, "n_regionkey": key % 4} for key in range(6)],
        "customer": [
            {
                "c_custkey": key,
                "c_name": rng.choice(CUSTOMERS),
                "c_nationkey": foreign_key(6),
            }
            for key in range(12)
        ],
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": foreign_key(12),
                "o_orderdate": rng.choice(
                    [datetime(2023, 12, 31, 23), datetime(2024, 1, 1), None]
                ),
            }
            for key in range(20)
        ],
        "part": [
            {
                "p_partkey": key,
                "p_name": rng.choice(["Bolt", "Bolt", None]),
                "p_retailprice": price,
            }
            for key, price in enumerate(
                [1.0, 1.0, 1.001, 0.0, -0.0, -1.0, math.nan, None]
            )
        ],
        "lineitem": [
            {
                "l_orderkey": rng.randrange(22),
                "l_partkey": foreign_key(8),
                "l_quantity": rng.choice([1.0, 1.0, 1.4, 0.0, math.nan, None]),
            }
            for _ in range(400)
        ],
    }
