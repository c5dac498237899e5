"""Builds small XLSX workbooks in memory for the decoder tests; all content is invented."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def make_workbook(sheets: dict[str, dict[int, dict[int, tuple]]], date1904: bool = False, shared: list[str] | None = None) -> bytes:
    """``sheets``: name -> {row_idx: {col: (kind, value)}}; kinds ``n``, ``d`` (serial, date style),
    ``s`` (shared string index), ``inline``, ``e`` (error), ``str`` (formula text)."""
    shared = shared or []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("_rels/.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="rId1" Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        sheet_xml = "".join(f'<sheet name="{escape(n)}" sheetId="{i+1}" r:id="rId{i+1}"/>' for i, n in enumerate(sheets))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{REL}"><workbookPr date1904="{1 if date1904 else 0}"/>'
                    f"<sheets>{sheet_xml}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i+1}" Type="{REL}/worksheet" Target="worksheets/sheet{i+1}.xml"/>' for i in range(len(sheets)))
        n = len(sheets)
        rels += f'<Relationship Id="rId{n+1}" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
        rels += f'<Relationship Id="rId{n+2}" Type="{REL}/styles" Target="styles.xml"/>'
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{sst}</sst>')
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{NS}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, rows in enumerate(sheets.values()):
            body = []
            for r, cells in sorted(rows.items()):
                cs = []
                for c, (kind, value) in sorted(cells.items()):
                    ref = f"{_col(c)}{r+1}"
                    if kind == "n":
                        cs.append(f'<c r="{ref}"><v>{value}</v></c>')
                    elif kind == "d":
                        cs.append(f'<c r="{ref}" s="1"><v>{value}</v></c>')
                    elif kind == "s":
                        cs.append(f'<c r="{ref}" t="s"><v>{value}</v></c>')
                    elif kind == "inline":
                        cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>')
                    elif kind == "e":
                        cs.append(f'<c r="{ref}" t="e"><v>{value}</v></c>')
                    elif kind == "str":
                        cs.append(f'<c r="{ref}" t="str"><f>A1</f><v>{escape(value)}</v></c>')
                body.append(f'<row r="{r+1}">{"".join(cs)}</row>')
            zf.writestr(f"xl/worksheets/sheet{i+1}.xml", f'<worksheet xmlns="{NS}"><sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()
