"""Test the CSV and XLSX export readers with synthetic cell values that cover parser edge cases."""

import csv
from datetime import UTC, date, datetime
from pathlib import Path
from random import Random
from zipfile import ZipFile

import pytest

from flockroll.plans.roster.exports import ingest_csv_exports, ingest_workbooks
from flockroll.plans.roster.imports import import_export_files, import_workbook_tabs
from flockroll.sources.csv_exports import read_csv_exports
from flockroll.sources.export_files import list_export_files
from flockroll.sources.warehouse import Warehouse
from flockroll.sources.workbooks import read_workbooks
from tests.builders import NOON, collect_by_key, read_published_rows, collect_rows

CSV_EDGE_CASES = [
    'a,"b"',
    '"',
    '""',
    '"x',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "\r",
]
CSV_EDGE_CASES += [" padded ", " ", "007", "NULL", "#x", "𠮷é", "a\0b", "a\uffffb"]
NOON_MICROS = int(NOON.timestamp()) * 1_000_000
SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def write_csv(
    export_dir: Path,
    unit_id: int,
    rows: list[list],
    line_terminator: str = "\n",
    encoding: str = "utf-8",
) -> None:
    path = export_dir / str(unit_id) / f"{NOON_MICROS}.csv"
    path.parent.mkdir(parents=True)
    with path.open("w", newline="", encoding=encoding) as stream:
        csv.writer(stream, lineterminator=line_terminator).writerows(rows)


@pytest.mark.parametrize("block_bytes", ["128m", "41"])
def test_csv_ingest_preserves_values_and_maps_headers_per_file(
    spark, tmp_path, settings, block_bytes
):
    settings(
        {
            "spark.sql.files.openCostInBytes": block_bytes,
            "spark.sql.files.minPartitionNum": "48",
        }
    )
    export_dir = tmp_path / "csv exports"
    write_csv(
        export_dir,
        1,
        [
            ["Full Name", "Birthplace"],
            *([value, value] for value in CSV_EDGE_CASES),
            ["", ""],
            ["last"],
        ],
    )
    extra_columns = [f"Extra {i}" for i in range(70)]
    write_csv(
        export_dir,
        2,
        [
            ["Gender", *extra_columns, " Gender\t", " Full Name "],
            ["x", *extra_columns, "F", "Test, Pat"],
        ],
    )
    write_csv(
        export_dir,
        3,
        [["Full Name", "Gender"], ["Test, Lee", "M"]],
        "\r\n",
        "utf-8-sig",
    )
    write_csv(export_dir, 4, [["Full Name"]])

    rows = sorted(
        collect_rows(ingest_csv_exports(spark, str(export_dir))),
        key=lambda row: (row["unit_id"], row["seq"]),
    )
    assert {row["pull_ts"] for row in rows} == {NOON}
    assert [
        (row["unit_id"], row["seq"], row["full_name"], row["birthplace"], row["gender"])
        for row in rows
    ] == [
        *((1, seq, value, value, None) for seq, value in enumerate(CSV_EDGE_CASES, 1)),
        (1, len(CSV_EDGE_CASES) + 1, None, None, None),
        (1, len(CSV_EDGE_CASES) + 2, "last", None, None),
        (2, 1, "Test, Pat", None, "F"),
        (3, 1, "Test, Lee", None, "M"),
    ]


def test_csv_reader_handles_multiline_cells_spanning_partitions(
    spark, tmp_path, settings
):
    rng = Random(7)
    values = [
        "".join(rng.choices(['"', "\n", "\r\n", ",", "a"], k=rng.choice([1, 3, 900])))
        for _ in range(60)
    ]
    write_csv(
        tmp_path,
        1,
        [["Full Name", "Gender"], *([value, "F"] for value in values)],
        "\r\n",
    )
    settings(
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "48",
        }
    )
    assert spark.read.text(str(tmp_path / "1")).rdd.getNumPartitions() >= 48

    rows_df, files_df = read_csv_exports(spark, str(tmp_path))
    assert collect_by_key(rows_df, "seq", "full_name") == dict(enumerate(values, 1))
    assert list(collect_by_key(files_df, "file", "row_count").values()) == [len(values)]


def test_unescaped_quote_raises_instead_of_merging_rows(spark, tmp_path):
    (tmp_path / "1_1.csv").write_text('Full Name\nPat\n\nLee 5" tall\nKim 6" tall\n')
    with pytest.raises(Exception, match="quote is out of place in row 2 of .*1_1.csv"):
        ingest_csv_exports(spark, str(tmp_path))


def test_truncated_csv_is_not_published(spark, tmp_path, output_dir):
    write_csv(tmp_path / "in", 1, [["Full Name"], ["Test, Pat"]])
    expected_counts_df = spark.sql(
        f"SELECT 1L AS unit_id, timestamp_micros({NOON_MICROS}) AS pull_ts, 2L AS row_count"
    )
    with pytest.raises(ValueError, match="expected number of rows"):
        ingest_csv_exports(
            spark, str(tmp_path / "in"), output_dir, expected_rows=expected_counts_df
        )
    assert Warehouse(spark, output_dir).version == 0


def write_workbook(
    path: Path,
    properties_xml: str = "",
    tabs: tuple[str, str] = ("Old", "New"),
    active: str = "",
    texts: str = "",
) -> None:
    def build_inline_cell(text: str, ref_attribute: str = "") -> str:
        return f'<c {ref_attribute} t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'

    headers = [
        " Full Name ",
        "Birth Date (1 Jan 1990)",
        "Address - Postal Code",
        "Move In Date",
        "Birthplace",
    ]
    header_xml = f"<row>{''.join(map(build_inline_cell, headers))}</row>"
    rows_xml = f"""
        <row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" s="1"><v>40609.75</v></c><c r="C2" s="3"><v>12345.0</v></c>
            <c r="D2" s="2"><v>40609</v></c><c r="E2" t="e"><v>#N/A</v></c></row>
        <row r="3">{build_inline_cell("Nameless", 'r="E3"')}</row>
        <row r="7"><c t="str"><f>A1</f><v>Test, Lee</v></c>{build_inline_cell("7 Mar 2011")}{build_inline_cell("00501")}
            <c t="d"><v>2011-03-07T10:00:00</v></c>{build_inline_cell(" a_x000D_&amp;_x005F_x0041_")}</row>"""
    parts = {
        "workbook.xml": f"""<workbook {SPREADSHEET_XMLNS} xmlns:r="urn:links">{properties_xml}
            <bookViews><workbookView activeTab="1"/></bookViews>
            <sheets><sheet name="{tabs[0]}" r:id="b"/><sheet name="{tabs[1]}" r:id="a"/></sheets></workbook>""",
        "_rels/workbook.xml.rels": '<R><L Id="a" Target="/xl/new.xml"/><L Id="b" Target="old.xml"/></R>',
        "sharedStrings.xml": f"""<sst {SPREADSHEET_XMLNS}><si><r><t>Test, </t></r><r><t>Pat</t></r><rPh><t>hint</t></rPh></si>
            {texts}</sst>""",
        "styles.xml": f"""<styleSheet {SPREADSHEET_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="d mmm yyyy"/>
            <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>
            <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
        "old.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{header_xml}<row>{build_inline_cell('Old, Al')}</row></sheetData></worksheet>",
        "new.xml": active
        or f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{header_xml}{rows_xml}</sheetData></worksheet>",
    }
    with ZipFile(path, "w") as archive:
        for name, content in parts.items():
            archive.writestr(f"xl/{name}", content)


def test_parsed_values_are_independent_of_cell_type(spark, tmp_path):
    workbook_dir = tmp_path / "work books"
    workbook_dir.mkdir()
    write_workbook(workbook_dir / "7.xlsx")
    write_workbook(workbook_dir / "8.XLSX", '<workbookPr date1904="1"/>')
    records_df = ingest_workbooks(spark, str(workbook_dir))
    selected_df = records_df.select(
        "sheet_row", "full_name", "birth_date", "zip", "move_in_date", "birthplace"
    )
    expected_date = date(2011, 3, 7)
    assert sorted(
        tuple(row.values()) for row in collect_rows(selected_df.filter("unit_id = 7"))
    ) == [
        (2, "Test, Pat", expected_date, "12345", expected_date, None),
        (7, "Test, Lee", expected_date, "00501", expected_date, " a\r&_x0041_"),
    ]
    assert collect_by_key(
        selected_df.filter("unit_id = 8"), "sheet_row", "birth_date"
    ) == {2: date(2015, 3, 8), 7: expected_date}


def build_prefixed_sheet(cells: list[str]) -> str:
    """Build indented, namespace-prefixed worksheet XML with a full name in column AB of each row."""
    rows = (
        f'<x:row>\n <x:c r="A{row_no}" s="1"/>\n <x:c r="AB{row_no}" {cell}\n </x:c>\n</x:row>'
        for row_no, cell in enumerate(['t="str"><x:v>Full Name</x:v>', *cells], 1)
    )
    body_xml = f'<x:cols><x:col min="1"/></x:cols><x:sheetData>{"".join(rows)}<x:row/></x:sheetData><x:rowBreaks/>'
    return f"<x:worksheet {SPREADSHEET_XMLNS.replace('=', ':x=')}>{body_xml}<x:oddHeader>Page</x:oddHeader></x:worksheet>"


def test_workbook_reader_parses_all_cell_encodings(spark, tmp_path):
    rich_text_runs = "<x:r><x:rPr><x:vertAlign/></x:rPr><x:t>a </x:t></x:r>\n <x:r><x:t/><x:t>b</x:t></x:r>"
    cases = {
        f't="inlineStr">\n <x:is>{rich_text_runs}<x:rPh sb="0"><x:t>hint</x:t></x:rPh></x:is>': "a b",
        "t='inlineStr'><x:is><x:t xml:space='preserve'> </x:t></x:is>": " ",
        't="str"><x:f>A1&amp;"x"</x:f><x:v>&lt;&#233;&#x20BB7;&amp;lt;&apos;&quot;></x:v>': "<é𠮷&lt;'\">",
        't="str"><x:v>a<![CDATA[<b>&amp;]]>\r\n$1\\</x:v>': "a<b>&amp;\n$1\\",
        't="inlineStr"><x:is><x:t>_xD842__xDFB7_ _x_ x_x0000_</x:t></x:is>': "𠮷 _x_ x\0",
        f't="str"><x:v>{"long &amp; " * 5000}</x:v>': "long & " * 5000,
        't="s">\n <x:v> 0 </x:v>': "Test, Pat",
        't="b"><x:v>1</x:v>': "True",
        "><x:v>1.23456785E7</x:v>": "12345678.5",
        "><x:v>0</x:v>": "0",
        's="1"><x:v>59</x:v>': "1900-02-28",
        "><x:v/>": None,
    }
    write_workbook(tmp_path / "7.xlsx", active=build_prefixed_sheet(list(cases)))
    actual = collect_by_key(
        read_workbooks(spark, str(tmp_path), piece_bytes=400), "sheet_row", "full_name"
    )
    assert actual == dict(enumerate([*cases.values(), None], 2))


@pytest.mark.parametrize(
    "end, complaint",
    [(None, "Cannot read the number five in .*7.xlsx"), (-90, "cut short")],
)
def test_corrupt_sheet_fails_the_job(spark, tmp_path, end, complaint):
    # Simulate corruption with an invalid numeric cell or truncated XML.
    write_workbook(
        tmp_path / "7.xlsx", active=build_prefixed_sheet(["><x:v>five</x:v>"])[:end]
    )
    with pytest.raises(Exception, match=complaint):
        collect_rows(read_workbooks(spark, str(tmp_path)))


def test_sheet_is_parsed_in_chunks_across_partitions(spark, tmp_path):
    write_workbook(tmp_path / "7.xlsx")
    unchunked_df = read_workbooks(spark, str(tmp_path))
    chunked_df = read_workbooks(spark, str(tmp_path), piece_bytes=16)
    assert collect_by_key(chunked_df, "sheet_row") == collect_by_key(
        unchunked_df, "sheet_row"
    )
    unnumbered_df = read_workbooks(spark, str(tmp_path), "Old", piece_bytes=16)
    assert collect_by_key(unnumbered_df, "sheet_row", "full_name") == {2: "Old, Al"}
    assert chunked_df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("piece_bytes", [16, 1 << 20])
def test_oversized_shared_string_table_is_joined_to_chunks(
    spark, tmp_path, monkeypatch, piece_bytes
):
    write_workbook(tmp_path / "7.xlsx")
    names = {index: f"Tëst, {index} & Co" for index in range(2, 30)}
    shared_strings_xml = "".join(
        f"<si><t>{text.replace('&', '&amp;')}</t></si>"
        for text in ["Full Name", *names.values()]
    )
    string_indices = [*reversed(names), 2, 29]
    sheet_xml = build_prefixed_sheet(
        [f"t='s'><x:v> {index} </x:v>" for index in string_indices]
    )
    write_workbook(
        tmp_path / "8.xlsx",
        active=sheet_xml.replace('"str"><x:v>Full Name', '"s"><x:v>1'),
        texts=shared_strings_xml,
    )
    monkeypatch.setattr(
        "flockroll.sources.workbooks.MAX_HELD_BYTES", len(shared_strings_xml)
    )
    rows_df = read_workbooks(spark, str(tmp_path), piece_bytes=piece_bytes).filter(
        "full_name IS NOT NULL"
    )
    actual = sorted(
        (row["file"][-6], row["sheet_row"], row["full_name"])
        for row in collect_rows(rows_df)
    )
    expected_joined = [
        ("8", row_no, names[index]) for row_no, index in enumerate(string_indices, 2)
    ]
    assert actual == [("7", 2, "Test, Pat"), ("7", 7, "Test, Lee"), *expected_joined]


@pytest.mark.parametrize("max_held_bytes", [0, 1 << 20])
def test_missing_shared_string_fails_the_job(
    spark, tmp_path, monkeypatch, max_held_bytes
):
    # Simulate corruption with an out-of-range shared string index.
    write_workbook(
        tmp_path / "7.xlsx", active=build_prefixed_sheet([" t='s'><x:v>999</x:v>"])
    )
    monkeypatch.setattr("flockroll.sources.workbooks.MAX_HELD_BYTES", max_held_bytes)
    with pytest.raises(Exception, match="Cannot read .*7.xlsx"):
        collect_rows(read_workbooks(spark, str(tmp_path)))


def test_sheet_can_be_selected_by_name(spark, tmp_path):
    write_workbook(tmp_path / "7.xlsx")
    assert collect_by_key(
        ingest_workbooks(spark, str(tmp_path), sheet="Old"), "sheet_row", "full_name"
    ) == {2: "Old, Al"}
    with pytest.raises(Exception, match="Cannot read sheet Missing of .*7.xlsx"):
        ingest_workbooks(spark, str(tmp_path), sheet="Missing")


def test_file_without_name_column_is_rejected_until_corrected(
    spark, tables, tmp_path, output_dir
):
    member = {
        "id": "pat",
        "full_name": "Pat",
        "household_id": "home",
        "lcr_status": "active",
    }
    data_dir = tables(
        members=[member],
        households=[
            {"id": "home", "household_name": "Pat", "activity_status": "Active"}
        ],
    )
    (landing_dir := tmp_path / "drop").mkdir()
    (landing_dir / f"2_{NOON_MICROS}.CSV").write_text("Full Name\nLee\n")
    for delimiter, last_seen_at, rejected_unit_ids in [
        (";", None, [1]),
        (",", NOON, []),
    ]:
        (landing_dir / f"1_{NOON_MICROS}.csv").write_text(
            f"Full Name{delimiter}Gender\nPat{delimiter}F\n"
        )
        members = collect_by_key(
            import_export_files(spark, data_dir, str(landing_dir), output_dir),
            "full_name",
        )
        assert (
            members["Pat"]["lcr_last_seen_at"],
            members["Pat"]["activity_status"],
        ) == (last_seen_at, "Active")
        assert [
            row["unit_id"]
            for row in read_published_rows(spark, output_dir, "refused_files")
        ] == rejected_unit_ids
        assert members["Lee"]["unit_id"] == 2


def test_dated_workbook_tabs_are_imported_chronologically(spark, tables, tmp_path):
    (landing_dir := tmp_path / "drop").mkdir()
    write_workbook(
        landing_dir / "7.xlsx", tabs=("may 3, 2026", "Roster 2026-06-07 12.00")
    )
    write_workbook(landing_dir / "8.xlsx", tabs=("2026-06-07T1200", "Notes"))
    members = collect_rows(import_workbook_tabs(spark, tables(), str(landing_dir)))
    assert sorted(
        (row["unit_id"], row["full_name"], row["updated_at"], row["activity_status"])
        for row in members
    ) == [
        (7, "Old, Al", datetime(2026, 5, 3, tzinfo=UTC), "Check for Moved Out"),
        (7, "Test, Lee", NOON, "Unknown"),
        (7, "Test, Pat", NOON, "Unknown"),
        (8, "Old, Al", NOON, "Unknown"),
    ]


def test_csv_reader_opens_only_selected_files(spark, tmp_path):
    landing_dir = tmp_path / "clerks" / "drop [1] 50% {a,b}"
    landing_dir.mkdir(parents=True)
    for file_name in ("1_100.csv", "1_200.csv"):
        (landing_dir / file_name).write_text(f"Full Name\n{file_name}\n")
    # Write a deliberately invalid checksum so that reading the older file fails.
    (landing_dir / ".1_100.csv.crc").write_bytes(b"crc\0" + (512).to_bytes(4) + b"nope")
    root_dir = str(landing_dir.parent)
    files_df = list_export_files(spark, root_dir)
    rows_df, _ = read_csv_exports(
        spark, root_dir, files_df.filter("unix_micros(pull_ts) = 200")
    )
    assert [row.full_name for row in rows_df.collect()] == ["1_200.csv"]
    with pytest.raises(Exception, match="FAILED_READ_FILE|Checksum"):
        read_csv_exports(spark, root_dir)
