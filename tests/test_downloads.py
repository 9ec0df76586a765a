"""Tests for reading drop folders, including storage accessible only via Hadoop FileSystem. All files are synthetic."""

from decimal import Decimal
from hashlib import sha256

from hearthbook.jobs import loading, outputs, refresh
from hearthbook.sources import drop_folders, transaction_files
from hearthbook.sources.csv_outputs import read_holdings
from hearthbook.sources.inbox import TRANSACTIONS
from hearthbook.toolkit.scratch import materialize
from tests import household, inbox_model
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    watching_actions,
    write_tables,
)

HEADER = "Date,Account,Description,Category,Amount"
EDGE_CASE_FILES = {
    "transactions [1] {a,b} 100%+é*.csv": f'﻿"Date"{HEADER[4:]}\r\n2026-01-05,"a\r\nb","""",c,1\r\n',
    "_transactions.csv": f'﻿\n \n{HEADER},Description\n""\n,\n\n2026-01-05,#,\\,"ends\r",\n2026-01-06,nul\0',
    ".transactions.csv": HEADER,
    "transactions, empty.csv": "",
}


def write_drop_folder(base_dir, files):
    for _, household_id, name, _, content in files:
        path = base_dir / "drop" / f"household_id={household_id}" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((content or "").encode())


def test_parsed_rows_and_file_statuses_match_reference_model(
    spark, rough_dir, tmp_path, remote_path, monkeypatch
):
    monkeypatch.setattr(drop_folders, "FILES_PER_BATCH", 25)
    files = [
        file
        for file in read_table_rows(rough_dir, "inbox_files")
        if "transactions" in file[2]
    ]
    files += [
        (-n, -7, name, "2026-01-01", text)
        for n, (name, text) in enumerate(EDGE_CASE_FILES.items(), 1)
    ]
    write_drop_folder(tmp_path, files)
    data_dir = write_tables(tmp_path / "data", inbox_files=files)
    names_by_id = {file[0]: file[2] for file in files}

    drop_dir = f"{remote_path}/drop"
    records_df = materialize(
        transaction_files.parse_records(
            drop_folders.read_drop_folders(spark, drop_dir), drop_dir
        )
    )
    status_df = materialize(transaction_files.validate_transaction_files(records_df))
    expected_statuses = [
        row[2:]
        for row in inbox_model.validate_inbox_files(data_dir)
        if row[1] == TRANSACTIONS
    ]
    assert_same_rows(
        status_df.select("household_id", "file_name", "status"), expected_statuses
    )
    accepted_df = transaction_files.accepted_records(records_df, status_df)
    actual_df = accepted_df.select(
        "file_name", "line_no", "household_id", *transaction_files.TRANSACTION_HEADERS
    )
    assert_same_rows(
        actual_df,
        [
            (names_by_id[file_id], *row)
            for file_id, *row in inbox_model.read_transactions(data_dir)
        ],
    )


def test_large_file_avoids_binary_file_scan_and_is_quarantined_on_bad_last_line(
    spark, tmp_path, out
):
    descriptions = [f'Shop "{n}",\r\n{"é" * (n % 50)}' for n in range(60_000)] + [
        "long\n" * 500_000
    ]
    lines = [
        '2026-01-05,Card,"{}",Groceries,-1\n'.format(text.replace('"', '""'))
        for text in descriptions
    ]
    text = "".join([HEADER, "\n", *lines])
    write_drop_folder(
        tmp_path,
        [
            (0, 1, "transactions 12:30.csv", 0, text),
            (0, 2, "transactions.csv", 0, text + "soon"),
        ],
    )
    plans = []
    with watching_actions(
        lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString())
    ):
        transactions_df = loading.read_transactions(
            spark, str(tmp_path), out, drop_dir=f"{tmp_path}/drop"
        )
    assert sorted(
        collect_rows(transactions_df, "household_id", "line_no", "description")
    ) == [(1, *line) for line in enumerate(descriptions, 1)]
    assert collect_rows(
        outputs.QUARANTINED_FILES.read(spark, out), "household_id", "status"
    ) == [(2, "bad_date")]
    assert not any("binaryFile" in plan for plan in plans)


def test_refresh_reads_directly_from_drop_folders(spark, tmp_path, remote_path, out):
    config_files = {
        "category_type_mapping.csv": "Category,Type\nGroceries,Expense\nMystery,Expense\n",
        "budget_expense.csv": "Line\nGroceries\nOthers\n",
    }
    write_drop_folder(
        tmp_path,
        [
            *household.drop_folder(1),
            *[(0, 1, name, 0, text) for name, text in config_files.items()],
        ],
    )
    refresh.refresh_households(
        spark, remote_path, out, drop_dir=f"{remote_path}/drop", strict=True
    )
    ledger_df = outputs.LEDGER.read(spark, out).select("budget_line", "amount")
    assert_same_rows(ledger_df, [("Groceries", Decimal("5700.01")), ("Others", 3_000)])
    assert_same_rows(
        read_holdings(spark, out).groupBy().sum("market_value"), [(25_500,)]
    )


def test_import_loads_every_file_from_remote_storage(spark, tmp_path, remote_path):
    write_drop_folder(
        tmp_path, [(0, 1, name, 0, text) for name, text in EDGE_CASE_FILES.items()]
    )
    imported_df = loading.import_drop_folders(
        spark, f"{remote_path}/data", f"{remote_path}/drop"
    )
    digests = [
        (name, sha256(text.encode()).hexdigest())
        for name, text in EDGE_CASE_FILES.items()
    ]
    assert_same_rows(imported_df.select("file_name", "digest"), digests)
