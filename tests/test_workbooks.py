"""Tests for workbook parsing and ingestion. The corrupt files and edge-case cells here are synthetic."""

import re
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from ordertide.plans.ingestion import audit_summary_workbooks, ingest_summary_workbooks
from ordertide.sources.inputs import SCHEMAS
from ordertide.sources.workbooks import parse_summary_workbooks
from ordertide.streaming.revisions import stream_workbook_intake
from tests.odd_rows import HEADERS
from tests.support import collect_sorted_rows, run_sql, create_df
from tests.workbook_files import read_first_sheet_values, make_workbook


def read_reference_uploads(data):
    """Yield each upload with its header row and, if all required headers are present, its raw data rows keyed by row number."""
    sql = "SELECT *, workbook_id = max(workbook_id) OVER (PARTITION BY file_name) AS is_current FROM summary_workbooks"
    for upload in run_sql(data, f"{sql} ORDER BY workbook_id").to_pylist():
        sheet, rows = read_first_sheet_values(upload["file_bytes"]), None
        header_row = None if sheet is None else sheet.pop(1, {})
        if header_row and set(HEADERS) <= set(header_row.values()):
            columns = [
                min(column for column in header_row if header_row[column] == header)
                for header in HEADERS
            ]
            rows = {
                row_number: [cells.get(column) for column in columns]
                for row_number, cells in sheet.items()
            }
            rows = {
                row_number: cells
                for row_number, cells in rows.items()
                if cells != [None] * 3
            }
        yield upload, header_row, rows


def expected_accepted_rows(data):
    for upload, _, rows in read_reference_uploads(data):
        for row_number, (day, status, quantity) in (
            (rows or {}).items() if upload["is_current"] else []
        ):
            try:
                day = (
                    date.fromisoformat(day)
                    if isinstance(day, str)
                    else date(1899, 12, 30) + timedelta(int(day))
                )
            except (TypeError, ValueError):
                continue
            quantity_text = (
                quantity if isinstance(quantity, str) else f"{quantity or 0:g}"
            )
            if re.fullmatch(r"-?[0-9]+", quantity_text):
                yield upload["workbook_id"], row_number, upload[
                    "store_id"
                ], day, status, quantity and int(quantity)


def test_ingestion_matches_reference_reader(spark, data, folder):
    ingest_summary_workbooks(spark, data, folder)
    assert collect_sorted_rows(ingest_summary_workbooks(spark, data, folder)) == list(
        expected_accepted_rows(data)
    )


def test_audit_matches_reference_reader(spark, data):
    expected = []
    for upload, header_row, rows in read_reference_uploads(data):
        if header_row is None:
            audit_fields = ("unreadable", None, None, None, None)
        elif rows is None:
            missing_header = next(
                header for header in HEADERS if header not in header_row.values()
            )
            audit_fields = (
                "missing_header",
                "|".join(header_row.values()),
                missing_header,
                None,
                None,
            )
        else:
            audit_fields = (
                "ok",
                "|".join(header_row.values()),
                None,
                len(rows),
                len({row[1] for row in rows.values()} - {None}),
            )
        expected.append(
            (
                upload["workbook_id"],
                upload["store_id"],
                upload["is_current"],
                *audit_fields,
            )
        )
    assert collect_sorted_rows(audit_summary_workbooks(spark, data)) == expected


def test_streaming_totals_match_latest_uploads(spark, data):
    quantities, counts = Counter(), Counter()
    for _, _, store_id, day, status, quantity in expected_accepted_rows(data):
        if status is not None:
            quantities[store_id, day, status] += quantity or 0
            counts[store_id, day, status] += 1
    expected = sorted((*key, quantities[key], counts[key]) for key in counts)
    assert collect_sorted_rows(stream_workbook_intake(spark, data)) == expected


def parse_workbook(spark, content):
    uploads_df = create_df(
        spark, [(1, 1, "a.xlsx", None, content)], SCHEMAS["summary_workbooks"]
    )
    return collect_sorted_rows(
        parse_summary_workbooks(uploads_df).select(
            "sheet_row", "period", "status", "quantity", "problem"
        )
    )


def test_casts_valid_cells_and_rejects_invalid_cells(spark):
    rows = [
        ["CantidadPedidos", "Nota", "Estado", "Fecha", "Estado"],
        [3.0, "x", " Entregado ", 45_351.99, "ignored"],
        ["-2", None, "", "2024-02-29"],
        [None, "only a note"],
        [None, None, "Cancelado", 45_351],
        [1, None, "Cancelado"],
        [1, None, "Cancelado", "2023-02-29"],
        [1, None, "Cancelado", "45351"],
        [1, None, "Cancelado", 1e12],
        [1.5, None, "Cancelado", 45_351],
        ["1 aprox", None, "Cancelado", 45_351],
    ]
    leap_day = date(2024, 2, 29)
    parsed = parse_workbook(spark, make_workbook(rows))
    assert parsed[1:4] == [
        (2, leap_day, " Entregado ", 3, None),
        (3, leap_day, None, -2, None),
        (5, leap_day, "Cancelado", None, None),
    ]
    assert [row[-1] for row in parsed[4:]] == ["date"] * 4 + ["quantity"] * 2


def test_parses_uncommon_xlsx_representations(spark):
    shared_strings = [f"<t>{header}</t>" for header in HEADERS]
    shared_strings.append(
        "<r><t>Entre</t></r><r><t>gado_x000D_</t></r><rPh><t>pronounced</t></rPh>"
    )
    header_xml = "".join(f'<c t="s"><v>{index}</v></c>' for index in range(3))
    rows_xml = (
        f'<row>{header_xml}</row><row><c><v>1</v></c><c t="s"><v>3</v></c><c><f>1+1</f><v>2</v></c></row>'
        '<row r="9"><c t="d"><v>2024-02-29T10:00:00</v></c><c r="C9" t="b"><v>1</v></c></row>'
    )
    assert parse_workbook(
        spark, make_workbook(rows_xml, shared_strings, '<workbookPr date1904="1"/>')
    )[1:] == [
        (2, date(1904, 1, 2), "Entregado\r", 2, None),
        (9, date(2024, 2, 29), None, None, "quantity"),
    ]


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (
            make_workbook([HEADERS, [1, "a", 1]]).replace(b"<t>a<", b"<t>b<"),
            "unreadable",
        ),
        (make_workbook("<row><c>"), "unreadable"),
        (make_workbook('<row><c t="s"><v>7</v></c></row>'), "unreadable"),
        (make_workbook([[], HEADERS, [1, "a", 1]]), "missing_header"),
    ],
    ids=["wrong checksum", "broken XML", "unknown shared text", "headers in row 2"],
)
def test_invalid_file_returns_single_error_row(spark, content, problem):
    assert parse_workbook(spark, content) == [(1, None, None, None, problem)]


def test_directory_ingestion_quarantines_invalid_rows_and_files(
    spark, tmp_path, folder
):
    files = {
        "local_7/july.xlsx": make_workbook(
            [HEADERS, [45_351, "Entregado", 4], ["ayer", "Entregado", 1]]
        ),
        "local_8/july.XLSX": b"Fecha,Estado,CantidadPedidos",
        "local_8/notes.txt": b"not a workbook",
    }
    for name, content in files.items():
        path = Path(tmp_path, "uploads", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    summary_df = ingest_summary_workbooks(
        spark, "unused", folder, files=str(tmp_path / "uploads")
    )
    assert collect_sorted_rows(summary_df.drop("workbook_id")) == [
        (2, 7, date(2024, 2, 29), "Entregado", 4)
    ]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert collect_sorted_rows(
        quarantine_df.select("store_id", "sheet_row", "problem", "detail")
    ) == [
        (7, 3, "date", '["ayer","Entregado","1"]'),
        (8, 1, "unreadable", "BadZipFile: File is not a zip file"),
    ]


def test_derives_store_id_from_top_level_directory_and_reports_empty_files(
    spark, tmp_path, folder
):
    names = (
        "local 17/a.xlsx",
        "almacén+8/a.xlsx",
        "local_5/2025/a.xlsx",
        "otros/2025/a.xlsx",
    )
    files = dict.fromkeys(names, make_workbook([HEADERS, [45_351, "Entregado", 4]])) | {
        "local 17/año vacío.xlsx": b""
    }
    root = tmp_path / "sent in 2024"
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    summary_df = ingest_summary_workbooks(spark, "unused", folder, files=str(root))
    assert collect_sorted_rows(summary_df.select("store_id")) == [(5,), (8,), (17,)]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine").select(
        "store_id", "file_name", "problem"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (None, names[3], "no_store"),
        (17, "local 17/año vacío.xlsx", "unreadable"),
    ]
    audit_df = audit_summary_workbooks(spark, "unused", files=str(root)).filter(
        "store_id = 17"
    )
    assert collect_sorted_rows(audit_df.select("outcome")) == [("ok",), ("unreadable",)]
