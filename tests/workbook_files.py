"""XLSX writer and reader for tests. They share no code with the package, so the implementations can be cross-checked."""

from __future__ import annotations

import html
import io
import re
import zipfile

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
CELL_PATTERN = re.compile(r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', re.DOTALL)


def make_workbook(
    rows: list[list] | str, shared_strings: list[str] = (), properties_xml: str = ""
) -> bytes:
    """Build an XLSX file with `rows` (values or raw XML) in its first tab. An empty draft sheet precedes it in the ZIP archive."""
    if not isinstance(rows, str):
        rows = "".join(
            _build_row_xml(row_number, row)
            for row_number, row in enumerate(rows, start=1)
        )
    parts = {
        "_rels/.rels": _build_relationships_xml(
            ("book", "officeDocument", "xl/workbook.xml")
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("draft", "worksheet", "worksheets/sheet1.xml"),
            ("first", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("texts", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{properties_xml}<sheets>'
        '<sheet name="a" sheetId="2" r:id="first"/><sheet name="b" sheetId="1" r:id="draft"/></sheets></workbook>',
        "xl/sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _build_row_xml(row_number: int, values: list) -> str:
    cells = "".join(
        _build_cell_xml(f"{column}{row_number}", value)
        for column, value in zip("ABCDEFG", values)
    )
    return f'<row r="{row_number}">{cells}</row>'


def _build_cell_xml(cell_ref: str, value: str | float | None) -> str:
    if isinstance(value, str):
        return (
            f'<c r="{cell_ref}" t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
        )
    return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'


def _build_relationships_xml(*relationships: tuple[str, str, str]) -> str:
    elements = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def read_first_sheet_values(
    content: bytes | None,
) -> dict[int, dict[str, str | float]] | None:
    """Return the first tab's non-empty values keyed by row number and column letter, or None if `content` is not a ZIP archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*?(worksheets/\w+\.xml)',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    rows: dict[int, dict[str, str | float]] = {}
    for column, row_number, attributes, inner_xml in CELL_PATTERN.findall(
        parts[f"xl/{sheet_path}"]
    ):
        if 't="s"' in attributes:
            inner_xml = shared_strings[int(re.sub(r"\D", "", inner_xml))]
        if text := html.unescape(re.sub(r"<.*?>", "", inner_xml)):
            rows.setdefault(int(row_number), {})[column] = (
                text if "t=" in attributes else float(text)
            )
    return rows
