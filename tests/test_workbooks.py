"""The workbook decoder on a hand-built workbook with shared strings, dates, numbers and gaps."""

import io
import tempfile
import zipfile

from litigia.sources.workbooks import decode_workbook, read_workbooks

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
HEADERS = [
    "Número do Processo", "Data de Distribuição", "Jurisdição", "Assunto", "Órgão Julgador",
    "Classe Judicial", "Status", "Polo Ativo", "Polo Passivo",
]


def build_workbook() -> bytes:
    # values made up for the test
    shared = HEADERS + ["Seção Judiciária do Pará", "Vara 1\nEndereço: Rua A", "tab\there_x000D_end"]
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
    sheet = (
        f'<worksheet xmlns="{NS}"><sheetData>'
        '<row r="1">' + "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(9)) + "</row>"
        '<row r="2"><c r="A2"><v>123</v></c><c r="B2" s="1"><v>43529</v></c><c r="C2" t="s"><v>9</v></c>'
        '<c r="E2" t="s"><v>10</v></c><c r="G2" t="s"><v>11</v></c>'
        '<c r="H2" t="inlineStr"><is><r><t>Ana </t></r><r><t>- CPF: 1</t></r></is></c></row>'
        '<row r="3"></row>'
        '<row r="5"><c r="I5" t="str"><v>X - CNPJ: 1</v></c></row>'
        "</sheetData></worksheet>"
    )
    styles = (
        f'<styleSheet xmlns="{NS}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    )
    rels = "http://schemas.openxmlformats.org/package/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{NS}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{rels}"><Relationship Id="rId7" Type="x" Target="worksheets/sheet9.xml"/></Relationships>',
        "xl/worksheets/sheet9.xml": sheet,
        "xl/sharedStrings.xml": f'<sst xmlns="{NS}">{sst}</sst>',
        "xl/styles.xml": styles,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buffer.getvalue()


EXPECTED = [
    (2, {
        "numero_processo": "123", "data_distribuicao_raw": "05/03/2019", "jurisdicao": "Seção Judiciária do Pará",
        "assunto_raw": None, "orgao_raw": "Vara 1\nEndereço: Rua A", "classe_raw": None,
        "status_raw": "tab\there\rend", "polo_ativo": "Ana - CPF: 1", "polo_passivo": None,
    }),
    (5, {
        "numero_processo": None, "data_distribuicao_raw": None, "jurisdicao": None, "assunto_raw": None,
        "orgao_raw": None, "classe_raw": None, "status_raw": None, "polo_ativo": None, "polo_passivo": "X - CNPJ: 1",
    }),
]


def test_decode_workbook():
    assert list(decode_workbook(build_workbook())) == EXPECTED


def test_read_workbooks_in_parallel(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data = build_workbook()
    for i in range(5):
        with open(f"{folder}/captura_{i:07d}.xlsx", "wb") as f:
            f.write(data)
    with open(f"{folder}/notes.txt", "w") as f:
        f.write("not a workbook")
    rows = read_workbooks(spark, folder).collect()
    assert len(rows) == 10
    assert {r.arquivo_origem for r in rows} == {f"captura_{i:07d}.xlsx" for i in range(5)}
    assert sorted({r.linha_planilha for r in rows}) == [2, 5]
