"""Read and write web archives (WARC 1.1) as ``.warc.zst`` files with Zstandard dictionary compression.

Each record is compressed as a separate frame to allow random access. Frames this small only compress
well with a dictionary, so each file starts with one, stored in a skippable frame and trained on the
first records written by its task.
"""

import re
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, min_by, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from flockroll.llm.tables import (
    Batches,
    as_bytes,
    deduplicate_by_id,
    checkpoint_and_clean_shuffle,
)
from flockroll.operators.skew import skew_join
from flockroll.session import task_count
from flockroll.sources.folders import Folder
from flockroll.sources.task_files import list_files, open_location

# Header of the skippable frame that holds the dictionary: magic number, then content size.
FRAME_HEADER_FORMAT = "<II"
DICTIONARY_MAGIC = 0x184D2A5D

DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 2 << 20
# Dictionary training needs several samples, so records are repeated when there are too few.
MIN_SAMPLES = 16
BATCH_BYTES = 8 << 20
READ_BYTES = 16 << 10

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"

MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def _target_uri(url: str | None, page_id: int) -> str:
    """Return the URL escaped for use in a header line, or a page URN if the URL is missing."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else f"urn:page:{page_id}"
    )


def _build_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = (
        f"{name}: {value}"
        for name, value in (fields | {"Content-Length": len(block)}).items()
    )
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def _build_page_record(page: dict, date: str) -> bytes:
    page_id = page["page_id"]
    original_id = page["original_id"]
    digest = page["digest"]
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(f"{date}/{page_id}/{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"], page_id),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER_TEMPLATE.format(len(page["html"])).encode()
    if original_id is None:
        return _build_record(fields, http_header + page["html"])
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(f"{date}/{original_id}/{digest}"),
        "WARC-Refers-To-Target-URI": _target_uri(page["original_url"], original_id),
        "WARC-Refers-To-Date": date,
    }
    return _build_record(fields | revisit_fields, http_header)


def _build_warcinfo_record(uri: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{date}/{uri}"),
        "WARC-Date": date,
        "WARC-Filename": uri.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: flockroll\r\nformat: WARC File Format 1.1\r\n"
    )


def _take_records(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    """Consume records until they total at least ``byte_budget`` bytes or the iterator is exhausted."""
    collected = []
    while byte_budget > 0 and (record := next(records, None)):
        collected.append(record)
        byte_budget -= len(record)
    return collected


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    samples = [record[:DICTIONARY_BYTES] for record in records] * (
        MIN_SAMPLES // len(records) + 1
    )
    dict_size = min(DICTIONARY_BYTES, max(1024, sum(map(len, records)) // 32))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=0.9, level=level
    )


def _write_file(
    uri: str, dictionary: bytes, frames: Iterable[bytes], file_bytes: int
) -> dict:
    """Write the warcinfo record, then pages until ``file_bytes`` is reached, to a temp file renamed on completion."""
    fs, path = open_location(uri)
    fs.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid4().hex}.open"
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    with fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20) as out:
        out.write(
            struct.pack(FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
        for page_count, frame in enumerate(frames):
            out.write(frame)
            if page_count and out.tell() >= file_bytes:
                break
        manifest_entry = {"path": uri, "records": page_count, "bytes": out.tell()}
    fs.move(temp_path, path)
    return manifest_entry


def _write_partition(
    folder: str, date: str, level: int, file_bytes: int, batches: Batches
) -> Batches:
    records = (
        _build_page_record(page, date)
        for batch in batches
        for page in batch.to_pylist()
    )
    if not (samples := _take_records(records, TRAINING_BYTES)):
        return
    dictionary = _train_dictionary(samples, level)
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    records = chain(samples, records)
    for file_index, first_record in enumerate(records):
        uri = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.zst"
        frames = map(
            compressor.compress,
            chain([_build_warcinfo_record(uri, date), first_record], records),
        )
        yield pa.RecordBatch.from_pylist(
            [_write_file(uri, dictionary.as_bytes(), frames, file_bytes)],
            MANIFEST_SCHEMA,
        )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to the lowest-id page with the same digest, without shuffling payloads."""
    digests = checkpoint_and_clean_shuffle(
        pages.where(length("html") >= min_bytes).select("page_id", "url", "digest")
    )
    original_aggs = F.min("page_id").alias("original_id"), min_by(
        "url", "page_id"
    ).alias("original_url")
    originals = (
        digests.groupBy("digest")
        .agg(*original_aggs, count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = skew_join(digests, originals, ["digest"]).where("page_id > original_id")
    return revisits.select("page_id", "original_id", "original_url")


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime,
    revisit_min_bytes: int = 100,
    level: int = 5,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new or empty folder, one WARC record per page.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the lowest id is a
    response record and the others are revisit records that refer to it. Null html becomes an empty payload,
    and a page without a url gets a URI based on its id. Task retries are idempotent and rewrite the same
    files. A failed attempt may leave a temporary ``.open`` file, which should not be read as an archive.

    Returns a manifest with each file's ``path``, number of page ``records`` and size in ``bytes``.
    """
    output_folder = Folder(pages.sparkSession, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} is not empty")
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(col("page_id").cast("bigint"), col("url").cast("string"), as_bytes("html"))
    pages = pages.withColumn("digest", sha2("html", 256))
    repartitioned = pages.repartition(task_count(pages.sparkSession), "page_id")
    records = repartitioned.join(
        _find_revisits(pages, revisit_min_bytes), "page_id", "left"
    ).sortWithinPartitions("page_id")
    date = f"{crawled_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_partition, output_folder.uri(), date, level, file_bytes
    )
    manifest = checkpoint_and_clean_shuffle(
        records.mapInArrow(write_partition, from_arrow_schema(MANIFEST_SCHEMA))
    )
    output_folder.create_text("_SUCCESS", "")
    return manifest


def _read_frames(file: pa.NativeFile, uri: str) -> Iterator[bytes]:
    """Yield each decompressed frame of a ``.warc.zst`` file. The dictionary may be raw, compressed or absent."""
    buffer = file.read(struct.calcsize(FRAME_HEADER_FORMAT))
    dictionary = None
    magic, dict_size = struct.unpack(FRAME_HEADER_FORMAT, buffer)
    if magic == DICTIONARY_MAGIC:
        buffer, dict_data = b"", file.read(dict_size)
        is_compressed = dict_data.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dict_data) if is_compressed else dict_data
        )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while buffer := buffer or file.read(READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (buffer := file.read(READ_BYTES)):
                raise ValueError(f"{uri} is cut short")
            chunks.append(frame_decoder.decompress(buffer))
        buffer = frame_decoder.unused_data
        yield b"".join(chunks)


def _parse_records(frames: Iterator[bytes], uri: str) -> Iterator[dict]:
    """Yield the response and revisit records of an archive. A record may span multiple frames."""
    for frame in filter(None, frames):
        header, _, block = frame.partition(BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        content_length = int(fields.get("content-length", 0))
        while (
            len(block) < content_length + len(BLANK_LINE)
            and (next_frame := next(frames, None)) is not None
        ):
            block += next_frame
        if not version.startswith("WARC/") or block[content_length:] != BLANK_LINE:
            raise ValueError(f"{uri} has a broken record")
        if fields["warc-type"] in ("response", "revisit"):
            yield {
                "record_id": fields["warc-record-id"],
                "record_type": fields["warc-type"],
                "page_id": (
                    int(fields["warc-page-id"]) if "warc-page-id" in fields else None
                ),
                "url": fields.get("warc-target-uri"),
                "refers_to": fields.get("warc-refers-to"),
                "declared_digest": fields.get("warc-payload-digest"),
                "payload": (
                    block[:content_length].partition(BLANK_LINE)[2]
                    if fields["warc-type"] == "response"
                    else None
                ),
            }


def _read_files(batches: Batches) -> Batches:
    buffered_records, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        fs, path = open_location(uri)
        with fs.open_input_stream(
            path, compression=None, buffer_size=BATCH_BYTES
        ) as file:
            for record in _parse_records(_read_frames(file, uri), uri):
                buffered_records.append(record)
                buffered_bytes += 1024 + len(record["payload"] or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_records, RECORD_SCHEMA)
                    buffered_records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_records, RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from the ``.warc.zst`` files under a folder, streaming each file.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``declared_digest``, and either ``payload`` (for
    responses) or ``refers_to`` (for revisits, the original's ``record_id``). A corrupt record raises an error.
    """
    paths = (
        list_files(spark, folder, "*.warc.zst")
        .select("path")
        .repartition(task_count(spark))
    )
    return paths.mapInArrow(_read_files, from_arrow_schema(RECORD_SCHEMA))
