"""Test that reading JSON dumps in slices returns the same rows as parsing the whole file in Python."""

import json
from random import Random

import pytest

from flockroll.sources.dump_slices import find_arrays, read_slices
from flockroll.sources.json_dumps import ENVELOPE_KEY, read_json_dump
from tests.builders import collect_rows
from tests.comparing import assert_same_rows

COLUMNS = {"id": "string", "note": "string", "tags": "array<string>", "level": "int"}
TEXT_FRAGMENTS = [
    '"',
    "\\",
    "\\" * 9,
    ",",
    "},{",
    "[",
    "]",
    "\n",
    "é",
    "😀",
    '"snapshot": [',
    "x" * 30,
]


def make_edge_case_rows(id_prefix: str, count: int = 40) -> list[dict]:
    rng = Random(id_prefix)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9)))
        for _ in range(count + 2)
    ]
    return [
        {
            "id": f"{id_prefix}{n}",
            "note": texts[n],
            "tags": texts[n : n + n % 3],
            "level": n,
        }
        for n in range(count)
    ]


@pytest.mark.parametrize("slice_bytes", [7, 300])
def test_sliced_read_handles_all_layouts_and_encodings(spark, tmp_path, slice_bytes):
    rows = {prefix: make_edge_case_rows(prefix) for prefix in "abcde"}
    ignored = make_edge_case_rows("decoy")
    files = {
        "one line.json": json.dumps(rows["a"], separators=",:").encode(),
        "indented.json": json.dumps(rows["b"], indent=1, ensure_ascii=False).encode(
            "utf-8-sig"
        ),
        "wrapped.json": json.dumps({ENVELOPE_KEY: rows["c"]}).encode(),
        "keys.json": json.dumps(
            {
                "before": {ENVELOPE_KEY: ignored},
                ENVELOPE_KEY: rows["d"],
                "after": ignored,
            }
        ).encode(),
        "wide.json": json.dumps(rows["e"]).encode("utf-16"),
        "blank.json": b"[" + b" " * 400 + b"]",
        "short.json": b"[]",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(
        collect_rows(read_json_dump(spark, str(tmp_path), COLUMNS, slice_bytes)),
        sum(rows.values(), []),
    )


def test_slice_length_is_bounded_relative_to_block_size(spark, tmp_path):
    rows = make_edge_case_rows("a", 500)
    (tmp_path / "dump.json").write_text(json.dumps({ENVELOPE_KEY: rows}))
    arrays = find_arrays(spark.read.load(str(tmp_path), "binaryFile"), ENVELOPE_KEY)
    slices = [row.text for row in read_slices(arrays, ENVELOPE_KEY, 2000).collect()]
    assert max(map(len, slices)) <= 2 * 2000 + 20
    assert sum(len(json.loads(text)[ENVELOPE_KEY]) for text in slices) == len(rows)


# Synthetic dumps that are intentionally malformed.
@pytest.mark.parametrize(
    "ending",
    [
        '{"id": "c"}',
        '{"id": "c", "level": "high"}]',
        '{"id": "c}, {}]',
        '{"level": 1}]',
    ],
)
def test_malformed_slice_raises_error_with_file_name(spark, tmp_path, ending):
    (tmp_path / "dump.json").write_text('[{"id": "a"}, {"id": "b"}, ' + ending)
    with pytest.raises(Exception, match="(Broken JSON|no id).*dump.json"):
        read_json_dump(
            spark, str(tmp_path / "dump.json"), COLUMNS, slice_bytes=8
        ).collect()
