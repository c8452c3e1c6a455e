"""Detect credentials in text using known patterns and a characters-per-token heuristic.

A byte-pair encoding (BPE) vocabulary encodes natural language and code at three or four characters per
token, while a random key averages only one or two. Digests and identifiers can look just as random but
are not credentials, so an allowlist excludes them first.
"""

import re
from base64 import b64decode
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat_ws, transform

from flockroll.llm.tables import (
    map_blocks,
    ensure_parallelism,
    share,
    get_document_texts,
)
from flockroll.llm.tokenizing import read_vocabulary

# Secret kind -> (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_SECRET_KIND = "random"

# Character set of base64 and most API keys.
KEY_CHARACTERS = "[A-Za-z0-9+/_-]"

# Strings that may look random but are not secrets. A name consists of lowercase, uppercase or capitalized
# words, with digits only at the end of each part. Undelimited single-case strings are left to the token heuristic.
_WORD_PATTERN = r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[A-Z]{2,}?(?=[A-Z][a-z]{2}))"
ALLOWLIST_PATTERNS = {
    "digest": r"(?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
    "labelled digest": r"(?i:md5|sha-?(?:1|224|256|384|512))[-_].+",
    "UUID": r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "object id": r"[0-9a-f]{24}",
    "name, path or number": rf"(?![a-z]+$|[A-Z]+$)(?>{_WORD_PATTERN}*+[A-Za-z]?[0-9]*+(?:[-_/+]++|$))++",
}
ALLOWLIST_REGEX = re.compile(
    "|".join(f"(?:{pattern})" for pattern in ALLOWLIST_PATTERNS.values())
)

# Pre-tokenization regex for byte-level BPE vocabularies in the tiktoken format.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes quadratic time, so long strings are tokenized in chunks of this many characters.
CHARS_PER_CALL = 512

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class SecretScanner:
    """Scans batches of text for secrets. Broadcast the instance so each worker loads the vocabulary once."""

    def __init__(self, ranks: str, min_chars: int, max_chars_per_token: float):
        self._ranks = ranks
        self._max_chars_per_token = max_chars_per_token
        self._forms = SECRET_PATTERNS | {
            RANDOM_SECRET_KIND: (
                f"({KEY_CHARACTERS}{{{min_chars},}})={{0,2}}",
                1,
                min_chars,
            )
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        rows = (line.split() for line in self._ranks.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in rows}
        return tiktoken.Encoding(
            "secret_scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def is_random(self, candidate: str) -> bool:
        """Return whether a string is not allowlisted and is at or below the characters-per-token threshold."""
        if ALLOWLIST_REGEX.fullmatch(candidate):
            return False
        chunks = (
            candidate[start : start + CHARS_PER_CALL]
            for start in range(0, len(candidate), CHARS_PER_CALL)
        )
        token_count = sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )
        return len(candidate) / token_count <= self._max_chars_per_token

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans in each UTF-8 text. Only texts that pass a fast regex prefilter are decoded."""
        spans = [[] for _ in range(len(texts))]
        for kind, (pattern, group, min_length) in self._forms.items():
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            ):
                for match in re.finditer(
                    pattern, texts[row].as_py().decode(errors="replace"), re.ASCII
                ):
                    if len(match[group]) >= min_length and (
                        kind != RANDOM_SECRET_KIND or self.is_random(match[group])
                    ):
                        spans[row].append((kind, *match.span()))
        return pa.array(
            [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans],
            pa.list_(SPAN_TYPE),
        )


def find_secrets(
    docs: DataFrame,
    ranks_file: str,
    min_chars: int = 20,
    max_chars_per_token: float = 1.9,
) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans`` (``kind``, ``start`` and exclusive ``end``).

    ``kind`` is either a key of ``SECRET_PATTERNS``, whose span covers the whole match, or ``random``: a run of
    at least ``min_chars`` key characters averaging at most ``max_chars_per_token`` under the tiktoken vocabulary
    in ``ranks_file``. Offsets are in code points, and spans of different kinds may overlap. Spans are sorted by
    start, then by kind in the order listed. Null or empty texts have no spans.
    """
    scanner = share(
        docs.sparkSession,
        SecretScanner(read_vocabulary(ranks_file), min_chars, max_chars_per_token),
    )

    def scan_block(block: pa.RecordBatch) -> dict:
        return {"doc_id": block["doc_id"], "spans": scanner.value.scan(block["text"])}

    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return map_blocks(ensure_parallelism(get_document_texts(docs)), scan_block, schema)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
