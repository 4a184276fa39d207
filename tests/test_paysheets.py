"""Reading paysheet CSV files: preamble, per-file headers, quoting, totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payrecon.operators.paysheets import (
    PaysheetHeaderError,
    data_records,
    file_invoice_totals,
    header_problems,
    payments,
    quarantine,
    validate_headers,
)
from payrecon.sources.paysheets import EmptyPaysheetFolderError, read_paysheet_folder, read_paysheet_stream

PREAMBLE = "Stocktake paysheet\nRegion: North\n\n"

# Made-up paysheets for the tests; names, numbers and amounts are invented.
FILE_A = (
    "﻿" + PREAMBLE.replace("\n", "\r\n")
    + "NAME,STUDENT NO.,INVOICE NO.,HOURS,AMOUNT PAID\r\n"
    + '"Doe, Jane",200000001,INV0000001,8,R412.50\r\n'
    + 'Sam Roe,200000002,INV0000001,8,"R 1,412.50"\r\n'
    + 'Al Poe,200000003,INV0000002,4,*\r\n'
    + '"Multi\r\nLine",200000004,INV0000002,4,N/A\r\n'
    + 'Bo Moe,200000005,,4,R10\r\n'
    + 'Cy Loe,200000006,INV0000003,4,\r\n'
    + 'Di Koe,200000007,INV0000003,4,""\r\n'
    + ',,,,\r\n'
)
FILE_B = (
    PREAMBLE
    + "AMOUNT PAID,BANK REF,INVOICE NO.,NAME\n"
    + "(100.00),X1,INV0000001,Ed\n"
    + "-R41.25,X2,inv0000001,Flo\n"
    + '"R 5,00",X3,INV0000004,"Gus ""G"" Ho"\n'
)
FILE_BAD = PREAMBLE + "NAME,INVOICE,AMOUNT\nA,INV0000001,5\n"
FILE_SHORT = "only\ntwo lines\n"


@pytest.fixture()
def files(spark):
    rows = [("a.csv", FILE_A), ("b.csv", FILE_B)]
    return spark.createDataFrame(rows, "file_name string, content string")


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_records_pick_cells_by_header_name(files):
    recs = rows_of(data_records(files), "file_name", "record", "invoice_number", "amount_text")
    assert recs == [
        ("a.csv", 1, "INV0000001", "R412.50"),
        ("a.csv", 2, "INV0000001", "R 1,412.50"),
        ("a.csv", 3, "INV0000002", "*"),
        ("a.csv", 4, "INV0000002", "N/A"),
        ("a.csv", 5, None, "R10"),
        ("a.csv", 6, "INV0000003", None),
        ("a.csv", 7, "INV0000003", ""),
        ("a.csv", 8, None, None),
        ("b.csv", 1, "INV0000001", "(100.00)"),
        ("b.csv", 2, "inv0000001", "-R41.25"),
        ("b.csv", 3, "INV0000004", "R 5,00"),
    ]


def test_payments_drop_star_null_amounts_and_null_invoices(files):
    kept = rows_of(payments(data_records(files)), "file_name", "record", "amount_paid")
    assert kept == [
        ("a.csv", 1, 412.5), ("a.csv", 2, 1412.5), ("a.csv", 4, None), ("a.csv", 7, None),
        ("b.csv", 1, 100.0), ("b.csv", 2, -41.25), ("b.csv", 3, 500.0),
    ]


def test_file_totals_are_per_file_and_zero_when_unparseable(files):
    totals = rows_of(file_invoice_totals(payments(data_records(files))), "file_name", "invoice_number",
                     "stocktake_totals")
    assert totals == [
        ("a.csv", "INV0000001", 1825.0), ("a.csv", "INV0000002", 0.0), ("a.csv", "INV0000003", 0.0),
        ("b.csv", "INV0000001", 100.0), ("b.csv", "INV0000004", 500.0), ("b.csv", "inv0000001", -41.25),
    ]


def test_quarantine_gives_first_reason(files):
    got = rows_of(quarantine(data_records(files)), "file_name", "record", "reason")
    assert got == [
        ("a.csv", 3, "star"), ("a.csv", 4, "unparseable"), ("a.csv", 5, "no invoice"),
        ("a.csv", 6, "no amount"), ("a.csv", 7, "unparseable"), ("a.csv", 8, "no invoice"),
    ]


def test_header_check_names_missing_columns(spark):
    df = spark.createDataFrame(
        [("a.csv", FILE_A), ("bad.csv", FILE_BAD), ("short.csv", FILE_SHORT)], "file_name string, content string"
    )
    problems = header_problems(df)
    assert rows_of(problems, "file_name", "missing") == [
        ("bad.csv", "INVOICE NO., AMOUNT PAID"), ("short.csv", "INVOICE NO., AMOUNT PAID"),
    ]
    with pytest.raises(PaysheetHeaderError, match="bad.csv"):
        validate_headers(problems)


def test_folder_read_keeps_relative_names_and_exact_content(spark, tmp_path):
    folder = tmp_path / "paysheets" / "paysheets"  # a folder named like its parent
    (folder / "2025-04").mkdir(parents=True)
    (folder / "2025-04" / "sheet_1.csv").write_bytes(FILE_A.encode("utf-8"))
    (folder / "sheet_2.csv").write_bytes(FILE_B.encode("utf-8"))
    df = read_paysheet_folder(spark, str(folder))
    got = {r.file_name: r.content for r in df.collect()}
    assert got == {"2025-04/sheet_1.csv": FILE_A, "sheet_2.csv": FILE_B}
    assert df.select(F.col("file_name")).count() == 2


def test_folder_without_visible_files_raises(spark, tmp_path):
    folder = tmp_path / "paysheets"
    (folder / "_staging").mkdir(parents=True)
    (folder / ".partial.csv").write_bytes(FILE_A.encode("utf-8"))
    (folder / "_staging" / "sheet_1.csv").write_bytes(FILE_A.encode("utf-8"))
    with pytest.raises(EmptyPaysheetFolderError, match="No paysheet file"):
        read_paysheet_folder(spark, str(folder))


def test_stream_reader_sees_the_same_files(spark, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "sheet_2.csv").write_bytes(FILE_B.encode("utf-8"))
    stream = read_paysheet_stream(spark, str(folder))
    assert stream.isStreaming
    assert stream.columns == ["file_name", "content"]


def test_repeated_files_point_at_first_copy(spark):
    import datetime as dt

    from payrecon.plans.quality import repeated_paysheet_files

    t = dt.datetime(2025, 5, 1)
    df = spark.createDataFrame(
        [("a.csv", t, FILE_A), ("a_again.csv", t + dt.timedelta(days=40), FILE_A), ("b.csv", t, FILE_B)],
        "file_name string, received_at timestamp_ntz, content string",
    )
    got = rows_of(repeated_paysheet_files(df), "file_name", "first_copy", "copies")
    assert got == [("a.csv", "a.csv", 2), ("a_again.csv", "a.csv", 2)]


def test_totals_of_separate_batches_stack_without_merging(spark, files):
    from payrecon.operators.paysheets import union_file_totals

    a = file_invoice_totals(payments(data_records(files.where(F.col("file_name") == "a.csv"))))
    b = file_invoice_totals(payments(data_records(files.where(F.col("file_name") == "b.csv"))))
    whole = file_invoice_totals(payments(data_records(files)))
    cols = ("file_name", "invoice_number", "stocktake_totals")
    assert rows_of(union_file_totals(a, b), *cols) == rows_of(whole, *cols)
