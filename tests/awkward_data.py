"""Small edge-case input tables. All data, including the malformed text, is synthetic.

The tables contain nulls, exact duplicates, extreme numbers and dates, corrupt dimensions and
strings that break delimited formats. Keys are skewed: one order, one customer, one product and
one file each account for about a third of their table.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import permutations

from starload.functions.dates import CALENDAR_START, OPEN_END_DATE, date_range
from tests.support import parse_timestamp, day

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    "\\N",
    "\\\\N",
    "ends with \\",
    '"',
    '""',
    'say "hi", twice',
    '\\"',
    "#comment",
    "tab\there",
    "line\nbreak",
    "old\rmac",
    "both\r\nends\r\n",
    "ctrl\x01a",
    "nul\x00byte",
    "﻿mark",
    "next\u0085line ",
    "café",
    "café",
    "北京",
    "￿",
    "\U0001f600" * 32,
    "x" * 300,
]
ADDRESSES = [
    "1 Oak St.",
    " 1 oak st. ",
    "1 OAK ST.\t",
    "2 Ash St.",
    "Élm",
    "élm",
    "",
    None,
]
CATEGORIES = ["Audio", "audio", "Audio ", "Tools", "￿", "\U0001f600", "", None]
CUSTOMERS = [-3, 0, *range(1, 25), 10**17 + 1]
PRODUCTS = [-2, 0, *range(1, 21), 10**17 + 3]
ORDERS = [
    -5,
    0,
    *range(1, 90),
    16383,
    16384,
    16386,
    3 * 10**9,
    *range(10**17, 10**17 + 40, 2),
]
EXTRACT_DAYS = date_range(day("2024-03-01"), day("2024-03-05"))
CHANGE_DAYS = [
    day(text)
    for text in (
        "2023-09-01",
        "2023-12-31",
        "2024-01-31",
        "2024-02-01",
        "2024-02-28",
        "2024-02-29",
    )
]
ORDER_DAYS = [
    *CHANGE_DAYS,
    *EXTRACT_DAYS,
    day("2023-11-05"),
    day("2024-01-10"),
    day("2024-02-20"),
]
EXTREME_TIMES = [
    None,
    parse_timestamp("0001-01-01 00:00:00"),
    parse_timestamp("1900-01-01 00:00:00"),
    parse_timestamp("1969-12-31 23:59:59.5"),
    parse_timestamp("2009-12-31 23:59:59.999999"),
    parse_timestamp("2010-01-01 00:00:00"),
    parse_timestamp("2024-03-10 02:30:00"),
    parse_timestamp("2050-01-01 00:00:00"),
    parse_timestamp("9999-12-31 23:59:59.999999"),
]
EXTREME_AMOUNTS = [None, Decimal(0), Decimal("-12.34"), Decimal("9999999999999999.99")]
MALFORMED_NUMBERS = [
    "",
    " 1",
    "1 ",
    "+1",
    "-1",
    "1.0",
    "1e3",
    "١",
    "9" * 19,
    "null",
    "\\N",
    "7\r",
]
MALFORMED_TIMES = [
    "\\N",
    "2024-02-30 10:00:00",
    "2023-02-29 10:00:00.0",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "2024-03-06 24:00:00",
    "2024-03-06 10:00:60",
    "2024-03-06T10:00:00",
    "2024-3-6 10:00:00",
    "2024-03-06 10:00:00.00",
    "2024-03-10 02:30:00",
]
MALFORMED_AMOUNTS = [
    "\\N",
    "12",
    "12.00",
    "12.",
    ".5",
    "-0",
    "1.234",
    "1,5",
    "9" * 17,
    "5\n",
    "NaN",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    dice = random.Random(seed)
    customers = {number: _generate_customer(dice) for number in CUSTOMERS}
    products = {code: _generate_product(dice) for code in PRODUCTS}
    tables = {
        "sales_order": _generate_order_lines(dice),
        "dim_customer": _generate_versions(dice, customers, _generate_customer),
        "dim_product": _generate_versions(dice, products, _generate_product),
        "customer_snapshot": _generate_extracts(dice, customers, _generate_customer),
        "product_snapshot": _generate_extracts(dice, products, _generate_product),
        "dim_order": [
            (number, number, 1, dice.choice([None, *ORDER_DAYS]), OPEN_END_DATE)
            for number in [7, 999, *dice.sample([n for n in ORDERS if n != 7], 80)]
        ],
        "cdc_time": [
            (day("2024-03-03"), day("2024-02-01")),
            (day("2024-02-02"), day("2024-02-29")),
        ],
        "order_text": _generate_file_lines(
            dice, [_generate_order_fields(dice) for _ in range(300)], "\t"
        ),
        "customer_text": _generate_file_lines(
            dice, _generate_member_records(dice, customers), "\t"
        ),
        "product_text": _generate_file_lines(
            dice, _generate_member_records(dice, products), "\x01"
        ),
    }
    facts = _generate_sales_facts(dice, tables)
    dated_lines = [line for line in tables["sales_order"] if line[3]]
    return tables | {
        "fact_sales_order": facts,
        "com_sales_order": _generate_pair_facts(dice, facts),
        "order_quarantine": dice.sample(tables["sales_order"], 200),
        "legacy_dim_customer": _generate_legacy_versions(dice, tables["dim_customer"]),
        "legacy_dim_product": _generate_legacy_versions(dice, tables["dim_product"]),
        "legacy_fact_sales_order": [
            (
                *line[:3],
                1,
                _maybe_edge_case(dice, line[5], EXTREME_AMOUNTS),
                line[3].date(),
            )
            for line in dice.choices(dated_lines, k=900)
        ],
    }


def _skewed_choice(dice: random.Random, values: list, hot_key):
    return hot_key if dice.random() < 1 / 3 else dice.choice(values)


def _maybe_edge_case(
    dice: random.Random, default, edge_cases: list, probability: float = 0.05
):
    return dice.choice(edge_cases) if dice.random() < probability else default


def _generate_customer(dice: random.Random) -> tuple:
    address = _maybe_edge_case(dice, f"{dice.randrange(60)} Long Rd.", ADDRESSES, 0.4)
    zip_code = dice.choice([None, 0, 1705, 1705])
    state = dice.choice(["PA", "pa", "NY", "", None])
    city = _maybe_edge_case(dice, "York", EDGE_CASE_TEXTS)
    return dice.choice(EDGE_CASE_TEXTS), address, zip_code, city, state


def _generate_product(dice: random.Random) -> tuple:
    return _maybe_edge_case(dice, "Plain Lamp", EDGE_CASE_TEXTS, 0.6), dice.choice(
        CATEGORIES
    )


def _generate_order_lines(dice: random.Random) -> list[tuple]:
    headers = {
        number: (_skewed_choice(dice, CUSTOMERS, 1), dice.choice(ORDER_DAYS))
        for number in ORDERS
    }
    headers[7] = (1, day("2024-02-29"))
    lines = []
    for _ in range(1100):
        number = _skewed_choice(dice, ORDERS, 7)
        customer, order_day = headers[number]
        order_time = dice.choice(
            [time.min, time.max, time(dice.randrange(24), dice.randrange(60))]
        )
        order_ts = datetime.combine(
            _maybe_edge_case(dice, order_day, ORDER_DAYS, 0.1), order_time
        )
        lag = timedelta(hours=dice.choice([0, 0, 0, 0, -1, -30, 24, 24.001, 50]))
        product_group = [code for code in PRODUCTS if code % 4 == number % 4]
        product = (
            _skewed_choice(dice, PRODUCTS, 3)
            if number % 7 == 0
            else dice.choice(product_group)
        )
        line = (
            number,
            _maybe_edge_case(dice, customer, [None, 777, 778, *CUSTOMERS[:9]], 0.15),
            _maybe_edge_case(dice, product, [None, 888]),
            _maybe_edge_case(dice, order_ts, EXTREME_TIMES),
            _maybe_edge_case(
                dice,
                min(order_ts + lag, parse_timestamp("2024-03-06 01:00")),
                EXTREME_TIMES,
            ),
            _maybe_edge_case(
                dice, Decimal(dice.randrange(100, 900)) / 100, EXTREME_AMOUNTS, 0.1
            ),
        )
        lines += [line] * _maybe_edge_case(dice, 1, [2, 3, 9])
    return lines


def _generate_versions(
    dice: random.Random, members: dict, generate_member
) -> list[tuple]:
    rows = []
    for key, current in list(members.items())[2:]:
        starts = sorted({CHANGE_DAYS[0], *dice.sample(CHANGE_DAYS, dice.randrange(3))})
        ends = [*starts[1:], _maybe_edge_case(dice, OPEN_END_DATE, CHANGE_DAYS, 0.2)]
        for version, (start, end) in enumerate(zip(starts, ends), start=1):
            values = _maybe_edge_case(dice, current, [generate_member(dice)], 0.3)
            rows.append(
                (
                    key,
                    *values,
                    version,
                    start,
                    _maybe_edge_case(dice, end, [OPEN_END_DATE, start], 0.1),
                )
            )
    for _ in range(len(rows) // 2):
        start = dice.choice(CHANGE_DAYS)
        end = dice.choice([*CHANGE_DAYS, OPEN_END_DATE])
        values = _maybe_edge_case(dice, members[1], [generate_member(dice)], 0.3)
        rows.append((1, *values, dice.randrange(9), start, end))
    rows.append((2, *members[2], 9, CHANGE_DAYS[1], CHANGE_DAYS[0] - timedelta(days=3)))
    rows.append((4, *members[4], 9, EXTRACT_DAYS[2], OPEN_END_DATE))
    rows.append((5, *members[5], 9, CHANGE_DAYS[4], date.max))
    surrogate_keys = dice.sample(range(-5, 5000), len(rows))
    return [(key, *row) for key, row in zip(surrogate_keys, rows)]


def _generate_legacy_versions(
    dice: random.Random, versions: list[tuple]
) -> list[tuple]:
    malformed = [None, "", "2.5", "3.0\n", "9" * 10, "NaN"]
    return [
        (
            key,
            key,
            *values,
            _maybe_edge_case(dice, f"{version}.0", [str(version), *malformed], 0.4),
            start,
            end,
        )
        for _, key, *values, version, start, end in versions + dice.sample(versions, 15)
    ]


def _generate_sales_facts(dice: random.Random, tables: dict) -> list[tuple]:
    customer_sks, product_sks = (
        [row[0] for row in tables[n]] for n in ("dim_customer", "dim_product")
    )
    return [
        (
            number,
            _maybe_edge_case(dice, dice.choice(customer_sks), [None, 9999]),
            _maybe_edge_case(
                dice, _skewed_choice(dice, product_sks, product_sks[0]), [None, 9999]
            ),
            _maybe_edge_case(
                dice, (order_ts.date() - CALENDAR_START).days + 1, [0, 5000]
            ),
            amount,
            order_ts.date(),
            dice.choice([-1, 3, 3, 3, 70_000]),
        )
        for number, _, _, order_ts, _, amount in tables["sales_order"][:300]
        if order_ts and order_ts.date() in ORDER_DAYS
    ]


def _generate_pair_facts(dice: random.Random, facts: list[tuple]) -> list[tuple]:
    copies_by_day = {order_day: dice.choice([0, 1, 1, 2]) for order_day in ORDER_DAYS}
    return [
        (
            a[3],
            a[1],
            a[0],
            a[2],
            _maybe_edge_case(dice, a[4], EXTREME_AMOUNTS, 0.01),
            b[2],
            b[4],
            a[5],
        )
        for a, b in permutations([fact for fact in facts if fact[2] is not None], 2)
        if (a[0], a[5]) == (b[0], b[5]) and a[2] < b[2]
        for _ in range(copies_by_day[a[5]])
    ]


def _generate_extracts(
    dice: random.Random, members: dict, generate_member
) -> list[tuple]:
    rows = []
    for extract_day in EXTRACT_DAYS:
        for key, values in members.items():
            updated = [
                _maybe_edge_case(dice, old, [new], 0.1)
                for old, new in zip(values, generate_member(dice))
            ]
            num_copies = 12 if key == 1 else dice.choice([0, 1, 1, 1, 1, 2])
            rows += [(key, *updated, extract_day)] * num_copies
    dice.shuffle(rows)
    return rows


def _generate_order_fields(dice: random.Random) -> list[str]:
    timestamp = (
        f"{date(2024, 3, dice.choice([5, 6, 6, 7]))} 09:30:00{dice.choice(['', '.0'])}"
    )
    ids = [
        dice.randrange(200, 230),
        _skewed_choice(dice, CUSTOMERS, 1),
        _skewed_choice(dice, PRODUCTS, 1),
    ]
    return [
        *(
            _maybe_edge_case(dice, str(value), [*MALFORMED_NUMBERS, f"00{value}"])
            for value in ids
        ),
        _maybe_edge_case(dice, timestamp, MALFORMED_TIMES, 0.15),
        _maybe_edge_case(dice, timestamp, MALFORMED_TIMES, 0.15),
        _maybe_edge_case(
            dice, "12.0", [*MALFORMED_AMOUNTS, "9999999999999999.99"], 0.25
        ),
    ]


def _generate_member_records(dice: random.Random, members: dict) -> list[list[str]]:
    records = []
    for key in [*members, *(_skewed_choice(dice, list(members), 1) for _ in range(60))]:
        values = [
            key,
            *_maybe_edge_case(dice, members[key], list(members.values()), 0.3),
        ]
        fields = ["\\N" if value is None else str(value) for value in values]
        record = [
            _maybe_edge_case(dice, field, [*MALFORMED_NUMBERS, f"0{field}"])
            for field in fields
        ]
        records.append(record)
    return records


def _generate_file_lines(
    dice: random.Random, records: list[list[str]], separator: str
) -> list[tuple]:
    lines, line_id = [], -10
    for fields in records + dice.sample(records, 20):
        line = separator.join(fields)
        malformed = [
            None,
            "",
            line + separator,
            line[:9],
            line[4:],
            "\t".join(fields),
            "loose",
        ]
        line_id += dice.choice([1, 1, 1, 10**12])
        file_name = _skewed_choice(dice, ["a", "b", "c", "d"], "large")
        lines.append((line_id, file_name, _maybe_edge_case(dice, line, malformed, 0.2)))
    return lines
