"""Low-level reader and writer for the zip container of an .xlsx file (ECMA-376), for use inside Spark tasks.

Cells are read as raw text and written from pre-rendered XML. Type conversion is left to Spark expressions.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from typing import IO, NamedTuple
from xml.etree import ElementTree

NUMBER, TEXT, OTHER = "number", "text", "other"
DATE_STYLE, TIME_STYLE = 1, 2

# Namespaces and content types defined by the OOXML specification.
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"

_ESCAPED_CONTROL = re.compile(r"_x(00[01][0-9A-F]|005F)_")


class Sheet(NamedTuple):
    """A worksheet whose rows are ``(row_number, cells)`` pairs.

    ``cells`` maps the column number of each non-empty cell to ``(kind, text)``. Rows and columns are 1-based.
    """

    rows: Iterator[tuple[int, dict[int, tuple[str, str]]]]
    counts_from_1904: bool


def read_first_sheet(content: bytes) -> Sheet:
    """Read the first sheet in tab order, which may differ from storage order.

    Rows are parsed lazily, so a corrupt file may raise either here or during iteration.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    if corrupt_entry := archive.testzip():
        raise zipfile.BadZipFile(f"{corrupt_entry} is damaged")
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_part)
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    ns = workbook.tag.removesuffix("workbook")
    shared_strings = (
        ElementTree.fromstring(archive.read(parts["sharedStrings"]))
        if "sharedStrings" in parts
        else []
    )
    (rel_id,) = (
        value
        for name, value in workbook.find(f"{ns}sheets/{ns}sheet").items()
        if name.endswith("}id")
    )
    rows = _iter_rows(
        archive.open(parts[rel_id]),
        ns,
        [_parse_rich_text(item, ns) for item in shared_strings],
    )
    properties = workbook.find(f"{ns}workbookPr")
    return Sheet(
        rows, properties is not None and properties.get("date1904") in ("1", "true")
    )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    part_dir, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(part_dir, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(posixpath.join(part_dir, rel.get("Target"))).lstrip(
            "/"
        )
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = target
    return targets


def _parse_rich_text(item: ElementTree.Element, ns: str) -> str:
    text = "".join(
        run.findtext(f"{ns}t", "") for run in [item, *item.findall(f"{ns}r")]
    )
    return _ESCAPED_CONTROL.sub(lambda match: chr(int(match[1], 16)), text)


def _iter_rows(
    sheet_file: IO[bytes], ns: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    row_number, row_tag = 0, f"{ns}row"
    for _, element in ElementTree.iterparse(sheet_file):
        if element.tag == row_tag:
            prev_row_number = row_number
            row_number = int(element.get("r", row_number + 1))
            if not prev_row_number < row_number < 2**31:
                raise ValueError(
                    f"row {row_number} cannot follow row {prev_row_number}"
                )
            yield row_number, _parse_cells(element, ns, shared_strings)
            element.clear()


def _parse_cells(
    row: ElementTree.Element, ns: str, shared_strings: list[str]
) -> dict[int, tuple[str, str]]:
    cells, column, value_tag = {}, 0, f"{ns}v"
    for cell in row.findall(f"{ns}c"):
        explicit_column = 0
        for letter in cell.get("r", "").rstrip("0123456789"):
            explicit_column = 26 * explicit_column + ord(letter) - ord("A") + 1
        column = explicit_column or column + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            text = "".join(
                _parse_rich_text(item, ns) for item in cell.findall(f"{ns}is")
            )
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        elif cell_type == "d" and text:
            text = text.partition("T")[0]
        if text:
            cells[column] = (
                (
                    NUMBER
                    if cell_type == "n"
                    else OTHER if cell_type in ("b", "e") else TEXT
                ),
                text,
            )
    return cells


def build_workbook(rows_xml: str) -> bytes:
    """Build a single-sheet workbook from ``<row>`` elements. The output is byte-for-byte deterministic."""
    content_types = {
        "workbook": "sheet.main",
        "worksheets/sheet1": "worksheet",
        "styles": "styles",
    }
    overrides = "".join(
        f'<Override PartName="/xl/{part}.xml" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.{content_type}+xml"/>'
        for part, content_type in content_types.items()
    )
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>{overrides}</Types>',
        "_rels/.rels": _build_relationships_xml(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            worksheet="worksheets/sheet1.xml", styles="styles.xml"
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>'
        '<numFmt numFmtId="165" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
        '<fonts><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills><fill><patternFill patternType="none"/></fill></fills><borders><border/></borders>'
        '<cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf/><xf numFmtId="164" applyNumberFormat="1"/>'
        '<xf numFmtId="165" applyNumberFormat="1"/></cellXfs>'
        '<cellStyles><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}">'
        f'<cols><col min="1" max="26" width="21" customWidth="1"/></cols><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            document = f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n{xml}'
            archive.writestr(zipfile.ZipInfo(name), document, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _build_relationships_xml(**targets: str) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets.items(), start=1)
    )
    return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{relationships}</Relationships>'
