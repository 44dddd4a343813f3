"""A minimal .xlsx writer for building test workbooks.

Text cells go to the shared-string table (or inline, on request), number
cells are written as numbers, and empty cells are left out, which is how
spreadsheet programs store them.
"""

from __future__ import annotations

import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

Cell = tuple[str, bool] | None  # (value, is_text) or an empty cell
Row = tuple[int, Sequence[Cell]]  # (1-based row number, cells left to right)

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def column_letters(i: int) -> str:
    """Letters of the 0-based column i: 0 -> A, 25 -> Z, 26 -> AA."""
    s = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        s = chr(65 + rem) + s
    return s


def write_workbook(path: str, sheets: Sequence[tuple[str, Sequence[Row]]], inline: bool = False) -> None:
    shared: list[str] = []
    index: dict[str, int] = {}

    def sheet_xml(rows: Sequence[Row]) -> str:
        out = []
        for row_no, cells in rows:
            cs = []
            for i, cell in enumerate(cells):
                if cell is None:
                    continue
                value, is_text = cell
                ref = f"{column_letters(i)}{row_no}"
                if not is_text:
                    cs.append(f'<c r="{ref}"><v>{escape(value)}</v></c>')
                elif inline:
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>')
                else:
                    if value not in index:
                        index[value] = len(shared)
                        shared.append(value)
                    cs.append(f'<c r="{ref}" t="s"><v>{index[value]}</v></c>')
            out.append(f'<row r="{row_no}">{"".join(cs)}</row>')
        return f'<?xml version="1.0" encoding="UTF-8"?><worksheet {_NS}><sheetData>{"".join(out)}</sheetData></worksheet>'

    parts = {f"xl/worksheets/sheet{n}.xml": sheet_xml(rows) for n, (_, rows) in enumerate(sheets, start=1)}
    sheet_entries = "".join(
        f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{n}" r:id="rId{n}"/>'
        for n, (name, _) in enumerate(sheets, start=1)
    )
    rels = "".join(
        f'<Relationship Id="rId{n}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
        f'worksheet" Target="worksheets/sheet{n}.xml"/>'
        for n in range(1, len(sheets) + 1)
    )
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/'
            'content-types"><Default Extension="xml" ContentType="application/xml"/></Types>',
        )
        zf.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0" encoding="UTF-8"?><workbook {_NS} {_RNS}><sheets>{sheet_entries}</sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/'
            f'2006/relationships">{rels}</Relationships>',
        )
        if shared:
            zf.writestr("xl/sharedStrings.xml", f'<?xml version="1.0" encoding="UTF-8"?><sst {_NS}>{sst}</sst>')
        for name, xml in parts.items():
            zf.writestr(name, xml)
