"""Only large workbooks should be shuffled before parsing."""

from random import Random
from zipfile import ZipFile

import pytest

from flockroll.sources.workbooks import PIECE_BYTES, read_workbooks
from tests.builders import collect_by_key
from tests.costs import shuffle_files


@pytest.mark.parametrize("piece_bytes, is_spread", [(PIECE_BYTES, False), (2000, True)])
def test_workbook_is_shuffled_only_when_larger_than_chunk_size(
    spark, tmp_path, piece_bytes, is_spread
):
    # Synthetic names use random hex strings, which compress poorly in shuffle files.
    names = [Random(seed).randbytes(500).hex() for seed in range(200)]
    rows_xml = "".join(
        f'<row><c t="inlineStr"><is><t>{text}</t></is></c></row>'
        for text in ["Full Name", *names]
    )
    with ZipFile(tmp_path / "1.xlsx", "w") as workbook:
        workbook.writestr(
            "xl/workbook.xml",
            '<workbook xmlns:r="r"><sheets><sheet name="A" r:id="1"/></sheets></workbook>',
        )
        workbook.writestr(
            "xl/_rels/workbook.xml.rels", '<Links><Link Id="1" Target="a.xml"/></Links>'
        )
        workbook.writestr(
            "xl/a.xml", f"<worksheet><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    with shuffle_files(spark) as files:
        actual = collect_by_key(
            read_workbooks(spark, str(tmp_path), piece_bytes=piece_bytes),
            "sheet_row",
            "full_name",
        )
    assert actual == dict(enumerate(names, 2))
    assert (files.total() > len(rows_xml) / 10) == is_spread
