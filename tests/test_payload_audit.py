"""Compare the payload audit with Python's JSON parser. The malformed payloads are synthetic."""

import json
import re
from collections import Counter
from collections.abc import Iterator

from flockroll.operators.payload_shapes import EXPECTED_KEYS
from flockroll.plans.quality.audits import payload_audit
from tests.builders import load_rows, requests, collect_rows
from tests.comparing import assert_same_rows
from tests.messy import MALFORMED_PAYLOADS

PAYLOADS = [
    *MALFORMED_PAYLOADS,
    *("true", " 1.5e3\n", "-0", "1e999", "1" * 50, '"{}"', "{}", "[[],{}]"),
    *(" ", "NaN", "01", "+1", "1.", "nul", '"\t"'),
    *(
        "1,2",
        '1,"a":2',
        "1] x",
        "1} x",
        '{"a":1}}',
        "[1]]",
        '{"a":1}{"a":2}',
        '{"a":1,}',
        "[1,]",
    ),
    *("/**/1", "\ufeff{}"),
    '{"full_name": "A", "full_name": [1, {"x": null}], "Full_Name": 2}',
    '{"zip": {"zip": [[{"a": [{"b": [[null, true, {"c": 1}]]}]}]]}, "people": [{"age": 1}, {"age": 2}, {"age": "3"}]}',
    r'{"a.b": {"[": 1, "]": 2, "\\": 3, "$": 4}, "": {"": 5}, "city": 6, "é😀": 7, "a": {"b": 8}}',
    '[{"full_name": 1, "other": 2}]',
]
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def walk_json(
    value, expected_keys: tuple, path: str = "$", is_unexpected: bool = False
) -> Iterator[tuple]:
    yield path, JSON_TYPES.get(type(value), "number"), is_unexpected
    for element in value if isinstance(value, list) else ():
        yield from walk_json(element, expected_keys, f"{path}[]", is_unexpected)
    for key, child in value.items() if isinstance(value, dict) else ():
        escaped_key = re.sub(r"[.\[\\]", r"\\\g<0>", key)
        yield from walk_json(
            child,
            expected_keys,
            f"{path}.{escaped_key}",
            is_unexpected or (path == "$" and key not in expected_keys),
        )


def flatten_payload(payload: str | None, expected_keys: tuple) -> list[tuple]:
    try:
        return list(walk_json(json.loads(payload, parse_constant=int), expected_keys))
    except (TypeError, ValueError):
        return [("$", "absent" if payload is None else "invalid", False)]


def test_reports_paths_types_and_counts(spark, tables, sample_dir):
    edge_cases = requests(
        "add_friend",
        "members",
        *({"payload": payload} for payload in PAYLOADS),
        first_id=-100,
    )
    logs = {
        source: load_rows(sample_dir, source) + edge_cases + edge_cases[-3:]
        for source in ("app_requests", "form_requests")
    }
    value_counts = Counter()
    request_counts = Counter()
    for source, rows in logs.items():
        for row in {row["request_id"]: row for row in rows}.values():
            group_key = source, row["request_type"]
            entries = [
                (*group_key, *value)
                for value in flatten_payload(
                    row["payload"], EXPECTED_KEYS.get(group_key, ())
                )
            ]
            value_counts.update(entries)
            request_counts.update(set(entries))
    columns = (
        "source request_type path json_type stray value_count request_count".split()
    )
    expected = [
        dict(zip(columns, (*key, count, request_counts[key])))
        for key, count in value_counts.items()
    ]
    assert_same_rows(collect_rows(payload_audit(spark, tables(**logs))), expected)


def test_returns_no_rows_without_requests(spark, tables):
    assert collect_rows(payload_audit(spark, tables())) == []
