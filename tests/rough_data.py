"""A small synthetic test dataset that is far dirtier than real exports.

Values are sampled from short lists so that ties, duplicates and near matches are common.
"""

import random
from datetime import date, datetime, timedelta

from hearthbook.sources.tables import SCHEMAS

HOUSEHOLDS = range(1, 25)
TIMES = [
    "2025-03-01 09:00:00",
    "2025-03-01 21:00:00",
    "2025-03-02 09:00:00",
    "2025-03-03 09:00:00",
    "2025-03-03 09:00:00.000001",
    "2026-02-14 23:59:59",
    "2026-09-30 12:00:00",
    "2026-10-03 12:00:00",
]
NUMBER_STRINGS = [
    "$1,234.50",
    "$1,234.50",
    "100",
    "2.5",
    "($7.00)",
    "-$7.00",
    "-",
    "--",
    "N/A",
    "$",
    "",
    None,
    "0",
    "0.005",
]
NUMBER_STRINGS += [
    "\xa0$250.00\t",
    "1e3",
    "(-5)",
    "()",
    "12.",
    ".5",
    "+3",
    "1.2.3",
    "\u0663",
    "99999999999999999999",
    "$ 40",
]
SYMBOLS = [
    "AAA",
    "AAA",
    "BBB",
    "CCC",
    "aaa",
    " AAA",
    "SWVXX",
    "SOXX",
    "DDD",
    "NA",
    "**",
    " ** ",
    "",
    None,
    "CASH",
]
SYMBOLS += [
    "Cash & Cash Investments",
    "Positions Total",
    "Pending Activity",
    "NO NUMBER",
    "Core**",
    "ÉTÉ",
    "FLAT",
]
ACCOUNTS = [
    "Roth IRA",
    "Roth IRA",
    "roth_ira",
    " Roth Saver\xa0",
    "Work Pension",
    "Admiral",
    "Total Return",
    "Joint",
]
ACCOUNTS += ["Plan (old)*", "Épargne", None]
TEXTS = [
    "Fund",
    "Fund",
    " Fund ",
    "fund",
    "",
    None,
    'The "A", B\\',
    "Zürich 😀",
    "\uff21",
    "#1",
]
PAYEES = [
    *TEXTS,
    "Gym #12",
    "GYM 7",
    "two\r\nlines",
    "one\nmore",
    "lone\rreturn",
    "1234",
    "ABNORMAL TRANSACTIONS",
]
CATEGORIES = ["Groceries"] * 6 + [
    " Groceries\t",
    "groceries",
    "Grocerie",
    "Pay",
    "Pay",
    "Moves",
    "Moves",
    "Moves",
]
CATEGORIES += [
    "Café",
    "Cafe",
    "Odd",
    "Lapsed",
    "",
    " ",
    None,
    "NA",
    "X",
    "A very long category name indeed",
    "Total",
]
AMOUNTS = ["-20.00"] * 3 + [
    "20.00",
    "20.00",
    "0.00",
    None,
    "-250.00",
    "-250.01",
    "-312.57",
    "-2000.00",
    "-2000.01",
]
AMOUNTS += ["2400.50", "-2400.50", "-9000.00", "1234567890.12"]
LABELS = [
    "Groceries",
    "groceries",
    " Dining ",
    "Pay",
    "Others",
    "others",
    "CAFÉ",
    "",
    None,
    "Rent",
    "Rent",
]
PRICED_SYMBOLS = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "SOXX",
    "SWVXX",
    "FLAT",
    "LATE",
    "GONE",
    "ÉTÉ",
    "CASH",
    "UNWATCHED",
]


def _generate_date_text(rng, year, invalid_rate):
    day = date(year, rng.choice([1, 1, 2, 3, 4, 5, 12]), rng.choice([1, 2, 3, 28]))
    day += timedelta(rng.choice([0, 0, 0, -2, 3]))
    if rng.random() < invalid_rate:
        return rng.choice(
            [
                "2025-02-30",
                "soon",
                " ",
                "2025-1-5",
                "13/1/2025",
                "2025-01-05 24:00:00",
                "2025-01-05T10:00:00",
            ]
        )
    formatted_dates = [
        f"{day}",
        f"{day}",
        f"\xa0{day} ",
        f"{day} 23:59:59",
        f"{day.month}/{day.day}/{day.year}",
        f"{day:%m/%d/%Y}",
    ]
    return None if rng.random() < 0.04 else rng.choice(formatted_dates)


def _generate_export(rng):
    year = rng.choice([2024, 2025, 2026])
    period = f"{year}-01-01_thru_{year + rng.choice([0, 1])}-12-31"
    file_name = rng.choice(
        [
            f"{period}_transactions.csv",
            f"Copy {period}_transactions.csv",
            "transactions.csv",
        ]
    )
    rows = [
        [
            _generate_date_text(rng, year, 0.002),
            rng.choice(["Card", "Card", "Bank", "Savings", None]),
        ]
        + [rng.choice(values) for values in (PAYEES, CATEGORIES, AMOUNTS)]
        for _ in range(rng.choice([0, 1, 2, 30, 150, 150]))
    ]
    recurring_bills = [
        [
            f"{year}-{month:02}-0{rng.choice([1, 4, 6])}",
            "Card",
            f"Club {month}",
            "Café",
            "-9.99",
        ]
        for month in range(1, 7)
    ]
    return file_name, rows + rows[:5] + (recurring_bills if len(rows) > 2 else [])


def _generate_position(rng):
    return [
        rng.choice(values)
        for values in (SYMBOLS, TEXTS, NUMBER_STRINGS, NUMBER_STRINGS, NUMBER_STRINGS)
    ]


def _generate_sheet(rng):
    years = rng.sample(range(2018, 2027), rng.choice([0, 1, 3, 7]))
    header = [
        rng.choice(["Line", "Total", "2020", None]),
        *[rng.choice(["{}", " {}\t"]).format(year) for year in years],
    ]
    header.insert(
        rng.randint(1, len(header)),
        rng.choice(["Notes", None, "20251", "2025 plan", "2025"]),
    )
    rows = [header]
    for label in [
        *rng.choices(LABELS, k=rng.choice([0, 6, 6])),
        rng.choice([" TOTAL", "Total", "Sum"]),
        rng.choice(LABELS),
    ]:
        amounts = ["100", " 2500.555 ", "-40.5", "0", "", None, "7."] * 20 + [
            "tbd",
            "1,000",
        ]
        cells = (
            ["=SUM(B2:B9)"] * 3
            if label == "Total"
            else rng.choices(amounts, k=rng.randint(0, len(header)))
        )
        rows.append(rng.choice([[label, *cells]] * 12 + [[], None]))
    return [
        (1 if n == 0 else 2 * n, cells)
        for n, cells in enumerate(rows)
        if n or rng.random() < 0.95
    ]


def _format_csv_record(rng, cells, quote_all=False):
    def format_cell(cell):
        needs_quotes = (
            quote_all or rng.random() < 0.2 or any(char in cell for char in ',"\r\n')
        )
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell

    return ",".join(format_cell(cell or "") for cell in cells) + rng.choice(
        ["", "", "", ","]
    )


def _generate_csv_records(rng, header, rows, quote_all=False):
    """Generate CSV records with shuffled columns, occasionally dropping or duplicating a column or truncating a row."""
    column_order = rng.sample(range(len(header)), len(header) - (rng.random() < 0.08))
    extra_column = rng.choice(["Extra", header[column_order[0]]])
    lines = [
        _format_csv_record(
            rng, [*[header[index] for index in column_order], extra_column], quote_all
        )
    ]
    for row in rows:
        cells = [*[row[index] for index in column_order], "x"]
        lines.append(
            _format_csv_record(rng, cells[: rng.choice([2] + [9] * 12)], quote_all)
        )
        lines += rng.choice([[]] * 30 + [[""], [" \t"]])
    return lines


def _generate_file_content(rng, lines):
    text = rng.choice(["\n", "\r\n"]).join(lines + rng.choice([[], [""], ["", ""]]))
    return rng.choice([text] * 30 + ["\ufeff" + text] * 10 + [None, "", "\ufeff \n"])


def _generate_drop_folder(rng):
    for file_index in range(rng.choice([0, 1, 1, 2, 2, 3])):
        lines = ['"Positions... as of today"', ""]
        for account in rng.choices(ACCOUNTS[:-1], k=3):
            header = [
                "Symbol",
                "Description",
                "Qty (Quantity)",
                "Mkt Val (Market Value)",
                "Cost Basis",
            ]
            records = _generate_csv_records(
                rng, header, [_generate_position(rng) for _ in range(8)], quote_all=True
            )
            section = [f" {account} ...12...3", *records[rng.random() < 0.1 :]]
            lines += section[rng.random() < 0.1 :] + rng.choice([[""], []])
        yield f"All-Accounts-Positions-2026-09-{file_index}.csv", lines
    for file_index in range(rng.choice([0, 1, 1, 1, 2, 2])):
        payments = [
            [rng.choice(values) for values in (ACCOUNTS, SYMBOLS, NUMBER_STRINGS)]
            for _ in range(rng.choice([0, 60, 60]))
        ]
        title = rng.choice([['"Income"'], [""], ["Income", " "]])
        header = ["Account Name", "Symbol", "Transaction Amount"]
        yield f"XXXX_InvestmentIncome_{file_index}-.CSV", title + _generate_csv_records(
            rng, header, payments
        )
    for file_name in rng.sample(
        [
            "Portfolio_Positions",
            "Portfolio_Positions_transactions.csv",
            "portfolio_positions",
        ],
        1,
    ):
        header = [
            " Account Name",
            "'SYMBOL'",
            rng.choice(["Description", "Name"]),
            "Quantity",
            "Current Value",
        ]
        header += [rng.choice(['Cost "Basis" Total', "Face Value"])]
        rows = [[rng.choice(ACCOUNTS), *_generate_position(rng)] for _ in range(20)]
        yield file_name, rng.choice([[], [""]]) + _generate_csv_records(
            rng, header, rows
        ) + ['"A footnote, at the end"']
    for file_name, lines in dict(
        _generate_export(rng) for _ in range(rng.choice([0, 1, 2, 2]))
    ).items():
        lines = [
            [*line[:-1], rng.choice([line[-1]] * 400 + [" 1.005"] * 9 + ["$5"])]
            for line in lines
        ]
        yield file_name, _generate_csv_records(
            rng, ["Date", "Account", "Description", "Category", "Amount"], lines
        )
    lookups = {
        "category_type_mapping.csv": (
            [" Category", "Type"],
            CATEGORIES,
            ["Expense", " Income", "Transfer", "", " "],
        ),
        "budget_category_aliases.csv": (["Category", "BudgetRow "], CATEGORIES, LABELS),
        "asset_allocation_mapping.csv": (
            ["Symbol", "Allocation"],
            SYMBOLS,
            ["bond", " US/intl ", "nan", "", "a\nb"],
        ),
    }
    for file_name, (header, keys, values) in lookups.items():
        if rng.random() < 0.3:
            yield file_name, _generate_csv_records(
                rng,
                header,
                [
                    [rng.choice(keys), rng.choice(values)]
                    for _ in range(rng.choice([0, 12, 12]))
                ],
            )


def _generate_prices(rng):
    days = [date(2001, 12, 31), date(2024, 1, 2)] + [
        date(2024, 4, 1) + timedelta(4 * n) for n in range(231)
    ]
    trend = [1.0]
    for _ in days:
        trend.append(trend[-1] * rng.uniform(0.95, 1.055))
    for symbol in PRICED_SYMBOLS:
        noise = {"AAA": 0.002, "BBB": 0.002, "CCC": 0.02}.get(symbol, 0.3)
        for day, level in list(zip(days, trend))[
            {"LATE": slice(-6, None), "GONE": slice(40)}.get(symbol, slice(None))
        ]:
            close = (
                10.0
                if symbol in ("FLAT", "SWVXX")
                else round(50 * level * rng.uniform(1 - noise, 1 + noise))
            )
            edge_values = [None, float("nan"), float("inf")] + (
                [0.0, -1.0, close + 1.0] if symbol in ("DDD", "GONE") else []
            )
            versions = [close] * (rng.random() < 0.97) + [rng.choice(edge_values)] * (
                rng.random() < 0.3
            )
            for fetch_no, value in enumerate(versions, 1):
                fetched_at = datetime(day.year, day.month, day.day) + timedelta(
                    fetch_no**9
                )
                yield from [(symbol, day, value, fetched_at)] * rng.choice([1, 2])


def generate_dirty_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {name: [] for name in SCHEMAS}
    for household_id in HOUSEHOLDS:
        exports = {
            (file_name, rng.choice(TIMES[:3])): lines
            for file_name, lines in (
                _generate_export(rng) for _ in range(rng.randint(0, 7))
            )
        }
        for (file_name, exported_at), lines in exports.items():
            step = rng.choice([1, 3, 5_000])
            tables["bank_transactions"] += [
                (household_id, file_name, exported_at, n * step, *line)
                for n, line in enumerate(lines, 1)
            ]
        for broker in ("primary", "secondary", "Primary"):
            for exported_at in rng.sample(TIMES, rng.randint(0, 4)):
                tables["position_lines"] += [
                    (
                        household_id,
                        broker,
                        exported_at,
                        n * 7_000,
                        rng.choice(ACCOUNTS),
                        *_generate_position(rng),
                    )
                    for n in range(rng.choice([1, 60, 60]))
                ]
        for exported_at in rng.sample(TIMES, rng.randint(0, 4)):
            tables["income_lines"] += [
                (
                    household_id,
                    exported_at,
                    n,
                    rng.choice(ACCOUNTS),
                    rng.choice(SYMBOLS),
                    rng.choice(NUMBER_STRINGS),
                )
                for n in range(rng.choice([1, 80, 80]))
            ]
        for file_name, lines in _generate_drop_folder(rng):
            tables["inbox_files"].append(
                (
                    len(tables["inbox_files"]),
                    household_id,
                    file_name,
                    rng.choice(TIMES),
                    _generate_file_content(rng, lines),
                )
            )
        for sheet in rng.sample(
            ["Expense", "Income", "expense"], rng.choice([0, 2, 3, 3, 3])
        ):
            tables["budget_sheets"] += [
                (household_id, sheet, *row) for row in _generate_sheet(rng)
            ]
        tables["budget_aliases"] += [
            (household_id, n, rng.choice(CATEGORIES), rng.choice([*LABELS, "Nowhere"]))
            for n in range(5)
        ]
        fragments = [
            "IRA",
            "ira",
            "pension",
            "r.th",
            "%",
            "(old)",
            "ÉPARGNE",
            " saver",
            "",
            None,
        ]
        tables["account_filters"] += [
            (household_id, fragment)
            for fragment in rng.choices(fragments, k=rng.randint(0, 4))
        ]
        watchlist = rng.choices(
            [*PRICED_SYMBOLS[:-1], "aaa", "NOPRICE", "", None], k=rng.choice([0, 1, 8])
        )
        tables["watchlists"] += [(household_id, symbol) for symbol in watchlist]

    category_types = [
        ("Groceries", "Income"),
        (" Groceries", " Expense\xa0"),
        ("Pay", "Income"),
        ("Moves", "Transfer"),
        ("Café", "Expense"),
    ]
    category_types += [
        ("Odd", "expense"),
        ("Lapsed", "Expense"),
        ("Lapsed", None),
        (None, "Income"),
        ("NA", ""),
        ("Total", "Expense"),
    ]
    category_types += [("A very long category name indeed", "Expense"), ("Y", "Asset")]
    tables["category_types"] = [
        (*entry, line_no) for line_no, entry in enumerate(category_types)
    ]
    asset_classes = [
        ("AAA", "bond"),
        ("AAA\t", " us/intl LARGE-cap 3x"),
        ("BBB", "bond"),
        ("BBB", None),
        ("ccc", "bond"),
        ("CASH", "cash"),
    ]
    asset_classes += [
        ("DDD", "NAN"),
        (None, "bond"),
        ("SWVXX", "BOND"),
        ("ÉTÉ", "marchés d'été"),
        ("FLAT", "total portfolio"),
    ]
    tables["allocation_map"] = [
        (*entry, line_no) for line_no, entry in enumerate(asset_classes)
    ]
    tables["daily_prices"] = list(_generate_prices(rng))
    payment_dates = [
        "2024-01-02",
        "2024-12-31",
        "2025-01-01",
        "2025-06-15",
        "2025-06-15",
        "2025-12-31",
        "2026-01-01",
        "2026-12-01",
    ]
    tables["dividend_payments"] = [
        (symbol, day, rng.choice(["0.5", "0.5", "1.234567", "-0.1", None]))
        for symbol in PRICED_SYMBOLS[::2]
        for day in payment_dates
    ]
    return tables
