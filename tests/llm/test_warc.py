"""Test that WARC archives round-trip losslessly and use the file layout that other tools expect."""

import struct
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import zstandard

from flockroll.llm import queries
from flockroll.llm.warc import read_archives, write_archives
from tests.builders import NOON, collect_by_key, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    load,
    generate_text,
    write_corpus,
)


def make_edge_case_pages() -> list[tuple]:
    """Return synthetic pages, some with WARC syntax embedded in the URL or body."""
    bodies = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        generate_text(Random(1), 50_000),
    ]
    urls = [
        None,
        "",
        "https://example.test/a b\r\nWARC-Type: revisit",
        "https://example.test/é",
    ]
    return [
        (100 - index, urls[index % 4], body) for index, body in enumerate(bodies * 3)
    ]


def test_round_trip_with_revisits(spark, tmp_path):
    expected, first_id_by_payload = {}, {}
    for page_id, _, html in sorted(make_edge_case_pages()):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        expected[page_id] = {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": sha256(payload).hexdigest(),
            "record_type": "response" if original_id == page_id else "revisit",
            "refers_to": None if original_id == page_id else original_id,
        }
    assert (
        collect_by_key(
            queries.warc_round_trip(
                spark, write_corpus(tmp_path, pages=make_edge_case_pages())
            ),
            "page_id",
        )
        == expected
    )


def read_zstd_frames(path: Path) -> tuple[zstandard.ZstdCompressionDict, list[bytes]]:
    data = path.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    remaining = data[8 + size :]
    frames = []
    while remaining:
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        decompressor.decompress(remaining)
        frames.append(remaining[: len(remaining) - len(decompressor.unused_data)])
        remaining = decompressor.unused_data
    return dictionary, frames


def test_writes_one_zstd_frame_per_record_using_leading_dictionary(
    spark, sample_dir, tmp_path
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    files = collect_rows(
        write_archives(pages_df, str(tmp_path), NOON, file_bytes=20_000)
    )
    paths = sorted(tmp_path.glob("*.warc.zst"))
    assert len(files) == len(paths) > 8 and sum(file["bytes"] for file in files) == sum(
        p.stat().st_size for p in paths
    )
    size_with_dict = size_without_dict = 0
    for path in paths:
        dictionary, frames = read_zstd_frames(path)
        for index, frame in enumerate(frames):
            header = zstandard.get_frame_parameters(frame)
            record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
            assert header.dict_id == dictionary.dict_id() != 0 and header.has_checksum
            assert record.startswith(
                b"WARC/1.1\r\nWARC-Type: " + (b"response" if index else b"warcinfo")
            )
            size_with_dict = size_with_dict + len(frame)
            size_without_dict = size_without_dict + len(zstandard.compress(record, 5))
    assert size_with_dict < 0.9 * size_without_dict

    expected_payloads = {
        page_id: html.encode()
        for page_id, html in load(sample_dir, "pages", "page_id", "html").items()
    }
    assert (
        collect_by_key(read_archives(spark, str(tmp_path)), "page_id", "payload")
        == expected_payloads
    )
    assert sum(file["records"] for file in files) == len(expected_payloads)


def test_rejects_overwrite_and_detects_truncated_archive(spark, tmp_path):
    pages_df = create_df(
        spark, "pages", [(1, "https://example.test/", generate_text(Random(1), 500))]
    )
    write_archives(pages_df, str(tmp_path), NOON)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path), NOON)
    (path,) = tmp_path.glob("*.warc.zst")
    # Simulate corruption by truncating the file.
    path.write_bytes(path.read_bytes()[:-50])
    with pytest.raises(Exception, match="is cut short"):
        collect_rows(read_archives(spark, str(tmp_path)))
