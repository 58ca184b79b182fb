"""Reading the first worksheet of xlsx archives; the archives are made up for the tests."""

import io
import zipfile

from bidscope.sources.workbook import read_sheet_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def archive(sheet: str, shared: str | None = None) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        if shared is not None:
            z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>")
    return out.getvalue()


def test_cells_of_every_kind():
    sheet = ('<row><c r="A1" t="s"><v>2</v></c><c r="BC1"><v>1.50</v></c><c r="D1" t="inlineStr"><is><t> a </t><t>b</t></is></c></row>'
             '<row/><row><c r="A3" t="s"><v>9</v></c><c r="B3"><v> </v></c></row>')
    shared = "<si><t>x</t></si><si><t>y</t></si><si><r><t>two </t></r><r><t>runs</t></r></si>"
    assert read_sheet_rows(archive(sheet, shared)) == ([{"A": "two runs", "BC": "1.50", "D": "a b"}, {}, {"A": "9"}], None)


def test_only_the_first_rows_are_read():
    rows, error = read_sheet_rows(archive('<row><c r="A1"><v>1</v></c></row>' * 5), limit=3)
    assert error is None and len(rows) == 3


def test_unreadable_content_gives_an_error():
    for content in (None, b"<html></html>", archive("")[:40]):
        rows, error = read_sheet_rows(content)
        assert rows is None and error
