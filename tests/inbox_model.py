"""Reference implementation of the inbox queries, processing one file and household at a time with the csv module."""

import csv
import io
import re
from collections import Counter, defaultdict, namedtuple
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fnmatch import fnmatchcase

from hearthbook.functions.text import WHITE_SPACE
from hearthbook.sources.broker_files import (
    FLAT_KEYWORDS,
    INCOME_HEADERS,
    SECTIONED_HEADERS,
)
from hearthbook.sources.inbox import FILE_PATTERNS
from hearthbook.sources.mapping_files import MAPPING_FILES
from hearthbook.sources.transaction_files import TRANSACTION_HEADERS
from tests.support import run_sql_definition, read_table_rows

File = namedtuple("File", "file_id household_id file_name modified_at content")


def _strip(text):
    return text if text is None else text.strip(WHITE_SPACE)


def _get_text(file):
    return (file.content or "").removeprefix("\ufeff")


def _split_lines(file):
    return list(enumerate(re.split("\r?\n", _get_text(file)), 1))


def _cells(line):
    return next(csv.reader([line]))


def _parse_records(file):
    lines = io.StringIO(_get_text(file), newline="").readlines()
    reader = csv.reader(lines)
    return [cells for cells in reader if _strip(lines[reader.line_num - 1])]


def _select_cells(header, cells, columns):
    padded = cells + [""] * len(header)
    return [
        padded[header.index(name)] or None if name in header else None
        for name in columns
    ]


def _day(text):
    date_formats = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    }
    for pattern, date_format in date_formats.items():
        if re.fullmatch(pattern, _strip(text or ""), re.ASCII):
            try:
                return datetime.strptime(_strip(text), date_format).date()
            except ValueError:
                return None
    return None


def _parse_number(text):
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", _strip(text or ""), re.ASCII):
        return None
    number = Decimal(_strip(text)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return number if abs(number) < 10**16 else None


def _parse_sectioned_file(file):
    rows = []
    seen_columns = set()
    account = None
    header = None
    for line_no, raw_line in _split_lines(file):
        line = _strip(raw_line)
        if "..." in line and not line.startswith('"'):
            account = _strip(line.partition("...")[0])
        elif '"Symbol"' in line:
            header = _cells(line)
            seen_columns.update(header)
        elif not line:
            header = None
        elif line.startswith('"') and header and account is not None:
            rows.append(
                (
                    line_no,
                    account,
                    *_select_cells(header, _cells(line), SECTIONED_HEADERS.values()),
                )
            )
    return (
        "ok" if seen_columns >= set(SECTIONED_HEADERS.values()) else "missing_column"
    ), rows


def _parse_income_file(file):
    (_, header), *body = [
        (n, _cells(line)) for n, line in _split_lines(file)[1:] if _strip(line)
    ] or [(0, [])]
    if not set(header) >= set(INCOME_HEADERS.values()):
        return "missing_column", []
    records = [
        (line_no, *_select_cells(header, cells, INCOME_HEADERS.values()))
        for line_no, cells in body
    ]
    return "ok", [
        (line_no, _strip(account), symbol, amount)
        for line_no, account, symbol, amount in records
    ]


def _parse_flat_file(file):
    (_, header), *body = [
        (n, _cells(line)) for n, line in _split_lines(file) if _strip(line)
    ]
    columns = [
        next(
            (name for name in header if keyword in re.sub("['\"]", "", name).lower()),
            None,
        )
        for keyword in FLAT_KEYWORDS.values()
    ]
    if None in columns[:2]:
        return "missing_column" if columns[0] else "ok", []
    rows = []
    for line_no, cells in body:
        values = _select_cells(header, cells, columns)
        symbol = "CASH" if _strip(values[1]) in (None, "", "**") else _strip(values[1])
        defaults = [None, None, symbol, "0", "0", "0"]
        rows.append(
            (
                line_no,
                *[
                    cell if name else default
                    for name, cell, default in zip(columns, values, defaults)
                ],
            )
        )
    return "ok", rows


def _transactions(file):
    header, *body = _parse_records(file)
    if not set(header) >= set(TRANSACTION_HEADERS.values()):
        return "missing_column", []
    records = [
        _select_cells(header, cells, TRANSACTION_HEADERS.values()) for cells in body
    ]
    if any(raw_date and not _day(raw_date) for raw_date, *_ in records):
        return "bad_date", []
    if any(amount and _parse_number(amount) is None for *_, amount in records):
        return "bad_amount", []
    if not re.search(
        r"\d{4}-\d\d-\d\d_thru_\d{4}-\d\d-\d\d", file.file_name
    ) and not any(raw_date for raw_date, *_ in records):
        return "no_year", []
    return "ok", [
        (
            line_no,
            _day(raw_date),
            account,
            description,
            _strip(category or "nan"),
            _parse_number(amount),
        )
        for line_no, (raw_date, account, description, category, amount) in enumerate(
            records, 1
        )
    ]


def _parse_file(file, kind):
    """Parse a file of the given kind and return its validation status and rows."""
    parsers = {
        "primary": _parse_sectioned_file,
        "income": _parse_income_file,
        "secondary": _parse_flat_file,
        "transactions": _transactions,
    }
    return parsers[kind](file) if _strip(_get_text(file)) else ("empty", [])


def _load_files(data_dir):
    return [File(*row) for row in read_table_rows(data_dir, "inbox_files")]


def _match_kinds(file):
    return [
        kind
        for kind, pattern in FILE_PATTERNS.items()
        if fnmatchcase(file.file_name, pattern)
    ]


def _read_rows_by_kind(data_dir, kind):
    return [
        (file.file_id, line_no, file.household_id, *cells)
        for file in _load_files(data_dir)
        if kind in _match_kinds(file)
        for line_no, *cells in _parse_file(file, kind)[1]
    ]


def read_sectioned_positions(data_dir):
    return _read_rows_by_kind(data_dir, "primary")


def read_flat_positions(data_dir):
    return _read_rows_by_kind(data_dir, "secondary")


def read_income_report(data_dir):
    return _read_rows_by_kind(data_dir, "income")


def read_transactions(data_dir):
    return _read_rows_by_kind(data_dir, "transactions")


def validate_inbox_files(data_dir):
    return [
        (
            file.file_id,
            kind,
            file.household_id,
            file.file_name,
            "ignored" if kind == "other" else _parse_file(file, kind)[0],
        )
        for file in _load_files(data_dir)
        for kind in _match_kinds(file) or ["other"]
    ]


def read_mapping(data_dir):
    entries = defaultdict(list)
    for lookup, (file_name, *columns) in MAPPING_FILES.items():
        for file in _load_files(data_dir):
            header, *body = (
                _parse_records(file) if file.file_name == file_name else []
            ) or [[]]
            header = [_strip(name) for name in header]
            for key, value in [
                _select_cells(header, cells, columns)
                for cells in body
                if set(header) >= set(columns)
            ]:
                if _strip(key):
                    entries[file.household_id, lookup, _strip(key)].append(
                        _strip(value) or None
                    )
    return [(*key, values[-1], len(values)) for key, values in entries.items()]


def _own(data_dir, lookup):
    overrides = defaultdict(dict)
    for household, lookup_name, key, value, _ in read_mapping(data_dir):
        if lookup_name == lookup:
            overrides[household][key] = value
    return overrides


def _run_with_lookup_overrides(data_dir, definition, lookup_table, lookup, **tables):
    """Run a SQL definition once with the shared lookup table, then once for each household that overrides it."""
    overrides = _own(data_dir, lookup)
    rows = [
        row
        for row in run_sql_definition(data_dir, definition, **tables)
        if row[0] not in overrides
    ]
    for household, entries in overrides.items():
        lookup_rows = [
            (key, value, line_no)
            for line_no, (key, value) in enumerate(entries.items())
        ]
        household_tables = {
            name: [row for row in table_rows if row[0] == household]
            for name, table_rows in tables.items()
        }
        rows += [
            row
            for row in run_sql_definition(
                data_dir, definition, **household_tables, **{lookup_table: lookup_rows}
            )
            if row[0] == household
        ]
    return rows


def _get_household_outcomes(data_dir, required, optional=()):
    """Yield each household with its status, first missing or invalid file kind, and latest files by kind."""
    files = {file.file_id: file for file in _load_files(data_dir)}
    latest_files = {file.household_id: {} for file in files.values()}
    for household, kind, file_id, *_ in run_sql_definition(data_dir, "latest_snapshot"):
        latest_files[household][kind] = files[file_id]
    for household, files_by_kind in latest_files.items():
        input_files = {
            kind: files_by_kind[kind]
            for kind in (*required, *optional)
            if kind in files_by_kind
        }
        errors = [
            ("missing_input", kind) for kind in required if kind not in input_files
        ]
        errors += [
            ("invalid_input", kind)
            for kind, file in input_files.items()
            if _parse_file(file, kind)[0] != "ok"
        ]
        yield household, *(errors[0] if errors else ("done", None)), input_files


def _get_portfolio_outcomes(data_dir):
    return _get_household_outcomes(data_dir, ["primary", "income"], ["secondary"])


def _build_broker_tables(data_dir):
    positions, income = [], []
    for household, status, _, input_files in _get_portfolio_outcomes(data_dir):
        for kind, file in input_files.items() if status == "done" else []:
            # Add a null placeholder row so a file with no rows still counts as an export. Every rule filters it out.
            for row in [(0, *[None] * 6), *_parse_file(file, kind)[1]]:
                if kind == "income":
                    income.append((household, file.modified_at, *row))
                else:
                    positions.append((household, kind, file.modified_at, *row))
    return {"position_lines": positions, "income_lines": income}


def portfolio_sync(data_dir):
    return _run_with_lookup_overrides(
        data_dir,
        "build_holdings",
        "allocation_map",
        "allocations",
        **_build_broker_tables(data_dir),
    )


def stream_portfolio_sync(data_dir):
    return portfolio_sync(data_dir)


def _to_export_rows(file, rows):
    return [(file.household_id, file.file_name, file.modified_at, *row) for row in rows]


def _run_on_downloads(data_dir, definition):
    transactions = []
    for _, status, _, input_files in _get_household_outcomes(
        data_dir, ["transactions"]
    ):
        if status == "done":
            # Add an undated placeholder row so a file with no rows still counts as an export. It is never booked.
            transactions += _to_export_rows(
                input_files["transactions"],
                [
                    (0, *[None] * 5),
                    *_parse_file(input_files["transactions"], "transactions")[1],
                ],
            )
    overrides = _own(data_dir, "aliases")
    aliases = [
        row
        for row in read_table_rows(data_dir, "budget_aliases")
        if row[0] not in overrides
    ]
    aliases += [
        (household, n, *entry)
        for household, entries in overrides.items()
        for n, entry in enumerate(entries.items())
    ]
    tables = {
        "bank_transactions": transactions,
        "budget_aliases": aliases,
        "budget_sheets": read_table_rows(data_dir, "budget_sheets"),
    }
    return _run_with_lookup_overrides(
        data_dir, definition, "category_types", "types", **tables
    )


def close_budget_year(data_dir):
    return _run_on_downloads(data_dir, "backfill_budget_years")


def refresh_households(data_dir):
    jobs = {
        "portfolio": (
            _get_portfolio_outcomes(data_dir),
            Counter(row[0] for row in portfolio_sync(data_dir)),
        ),
        "budget": (
            _get_household_outcomes(data_dir, ["transactions"]),
            Counter(row[0] for row in close_budget_year(data_dir) if row[-1]),
        ),
    }
    return [
        (household, job, status, kind, counts[household])
        for job, (outcomes, counts) in jobs.items()
        for household, status, kind, _ in outcomes
    ]


def reconcile_refresh(data_dir):
    """Reconcile input line counts and amounts against the output for each household and flow."""
    inputs = defaultdict(list)
    outputs = defaultdict(list)
    tables = _build_broker_tables(data_dir)
    all_positions = [
        (row[0], "primary", *row[2:4], "Any", "ANY", *row[6:])
        for row in tables["position_lines"]
        if row[3]
    ]
    for row in run_sql_definition(
        data_dir, "conform_positions", position_lines=all_positions
    ):
        inputs[row[0], "value"].append(row[8])
    for row in run_sql_definition(data_dir, "conform_positions", **tables):
        outputs[row[0], "value"].append(row[8])

    all_income = [
        (*row[:3], "Any", "ANY", row[5]) for row in tables["income_lines"] if row[2]
    ]
    unmatched_keys = {
        row[:3] for row in run_sql_definition(data_dir, "unmatched_income", **tables)
    }
    for amounts, lines in [(inputs, all_income), (outputs, tables["income_lines"])]:
        for *key, payment_count, amount in run_sql_definition(
            data_dir, "income_by_account", income_lines=lines
        ):
            amounts[key[0], "income"] += (
                [amount, *[0] * (payment_count - 1)]
                if tuple(key) not in unmatched_keys
                else []
            )

    resolved_categories = {
        (row[0], row[3])
        for row in _run_on_downloads(data_dir, "resolve_budget_lines")
        if row[5] != "unplaced"
    }
    for (
        household,
        _,
        line_no,
        _,
        in_year,
        _,
        _,
        category,
        _,
        amount,
    ) in _run_on_downloads(data_dir, "tag_transactions"):
        for flow, in_output in {
            "report": in_year,
            "ledger": in_year and (household, category) in resolved_categories,
        }.items():
            inputs[household, flow] += [amount or 0] if line_no else []
            outputs[household, flow] += [amount or 0] if in_output else []

    jobs = {
        ("value", "income"): _get_portfolio_outcomes(data_dir),
        ("report", "ledger"): _get_household_outcomes(data_dir, ["transactions"]),
    }
    completed_keys = [
        (row[0], flow)
        for flows, rows in jobs.items()
        for row in rows
        if row[1] == "done"
        for flow in flows
    ]
    totals = [
        (key, len(inputs[key]), sum(inputs[key]), len(outputs[key]), sum(outputs[key]))
        for key in completed_keys
    ]
    return [
        (
            *key,
            count_in,
            amount_in,
            count_in - count_out,
            amount_in - amount_out,
            amount_out,
        )
        for key, count_in, amount_in, count_out, amount_out in totals
    ]


def merge_holdings_snapshot(data_dir):
    stored_export_times = {
        household: exported_at
        for household, broker, exported_at in sorted(
            run_sql_definition(data_dir, "position_exports")
        )
        if broker == "primary"
    }
    fresh_households = {
        household
        for household, status, _, input_files in _get_portfolio_outcomes(data_dir)
        if status == "done"
        and input_files["primary"].modified_at
        >= stored_export_times.get(household, datetime.min)
    }
    new_rows = [
        (*row, date(2026, 10, 1))
        for row in portfolio_sync(data_dir)
        if row[0] in fresh_households
    ]
    updated_households = {row[0] for row in new_rows}
    return new_rows + [
        (*row, date(2026, 9, 1))
        for row in run_sql_definition(data_dir, "build_holdings")
        if row[0] not in updated_households
    ]


def merge_transaction_exports(data_dir):
    inbox_lines = [
        line
        for file in _load_files(data_dir)
        if "transactions" in _match_kinds(file)
        for line in _to_export_rows(file, _parse_file(file, "transactions")[1])
    ]
    candidates = defaultdict(list)
    for origin, lines in {
        "stored": read_table_rows(data_dir, "bank_transactions"),
        "inbox": inbox_lines,
    }.items():
        totals = defaultdict(Decimal)
        for line in lines:
            totals[line[:3]] += line[-1] or 0
        exports = run_sql_definition(
            data_dir, "infer_target_year", bank_transactions=lines
        )
        for household, file_name, exported_at, year, _, count, _, is_usable in exports:
            if is_usable:
                row = (
                    household,
                    year,
                    origin,
                    file_name,
                    exported_at,
                    count,
                    totals[household, file_name, exported_at],
                )
                candidates[household, year].append(
                    (datetime.max - exported_at, file_name, origin != "stored", row)
                )
    return [min(group)[-1] for group in candidates.values()]


def mapping_change_impact(data_dir):
    overrides = _own(data_dir, "types")
    changed_amounts = defaultdict(list)
    for household, year, *_, category, old_type, amount in run_sql_definition(
        data_dir, "tag_transactions"
    ):
        if (
            household in overrides
            and (new_type := overrides[household].get(category) or "UNMAPPED")
            != old_type
        ):
            changed_amounts[household, year, category, old_type, new_type].append(
                amount or 0
            )
    return [
        (*key, len(amounts), sum(amounts)) for key, amounts in changed_amounts.items()
    ]
