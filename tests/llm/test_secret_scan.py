"""Test detected secret spans against reference regexes. All keys and passwords here are fake test data."""

import re
from hashlib import sha256
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flockroll.llm import queries
from flockroll.llm.secret_scan import ALLOWLIST_REGEX, SecretScanner
from flockroll.llm.tokenizing import read_vocabulary
from tests.builders import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, load, write_corpus

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


@pytest.fixture(scope="module")
def scanner() -> SecretScanner:
    return SecretScanner(read_vocabulary("byte_bpe_50k.tiktoken"), 20, 1.9)


def reference_secret_spans(text: str) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_detects_known_patterns_and_random_strings(spark, small_dir, tmp_path):
    rng = Random(1)
    fragments = ["PassWord", "token", "api_key", "ſecret", "toKen", "=", " : ", '"']
    fragments += ["AKIA", "Z9" * 6, "0f" * 8, "😀", " ", "x"]
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts = dict(enumerate(texts, 1000)) | load(
        small_dir, "documents", "doc_id", "text"
    )
    texts[-1] = "é " * 200_000 + "q7ZxK2mVp9Lw4RtYb8NcJ3hD " + "k" * 300_000
    rows = collect_by_key(
        queries.secret_scan(spark, write_corpus(tmp_path, documents=texts.items())),
        "doc_id",
    )
    assert rows.keys() == texts.keys() and rows[-1]["spans"] == "random:400000:400024"
    for doc_id, row in rows.items():
        expected = reference_secret_spans(texts[doc_id] or "")
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in SECRET_PATTERNS
        )


@pytest.mark.parametrize(
    "alphabet", [ascii_letters + digits + "+/", ascii_uppercase + digits]
)
def test_detects_random_keys_with_high_recall(scanner, alphabet):
    rng = Random(2)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 60))) for _ in range(1000)]
    assert sum(map(scanner.is_random, keys)) >= 970


def test_detects_single_case_random_string_by_token_count(scanner):
    assert scanner.is_random("qzxkvjwpfhgdmbnrtylsqj")


@pytest.mark.parametrize(
    "harmless",
    [
        sha256(b"release").hexdigest(),
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC",
        "123E4567-E89B-12D3-A456-426614174000",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "XMLHttpRequestFactoryBean2",
        "usr/lib/x86_64-linux-gnu/libzstd",
        "MAX_QZX_RETRY_COUNT_V2",
        "31415926535897932384626433",
        "Donaudampfschifffahrtsgesellschaft",
        "internationalizations",
        "convert2base64AndThenCompress",
        "-" * 40,
    ],
)
def test_does_not_flag_digests_identifiers_or_words(scanner, harmless):
    assert not scanner.is_random(harmless)


def test_random_spans_match_reference_tokenizer(scanner, small_dir):
    rng = Random(5)
    tokenizer = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    fragments = [
        *ascii_letters,
        *digits,
        *"+/_-",
        " é ",
        "==",
        "the",
        "tion",
        "config",
        "Value",
    ]
    texts = [
        "".join(rng.choices(fragments, [1] * 66 + [rng.choice([1, 4])] * 6, k=150))
        for _ in range(200)
    ]
    texts += load(small_dir, "documents", "doc_id", "text").values()
    candidates = [
        list(re.finditer("([A-Za-z0-9+/_-]{20,})={0,2}", text)) for text in texts
    ]

    def is_random(candidate: str) -> bool:
        return len(candidate) <= 1.9 * len(
            tokenizer.encode(candidate)
        ) and not ALLOWLIST_REGEX.fullmatch(candidate)

    expected = [
        [match.span() for match in doc_matches if is_random(match[1])]
        for doc_matches in candidates
    ]
    actual = scanner.scan(pa.array([text.encode() for text in texts])).to_pylist()
    assert [
        [(span["start"], span["end"]) for span in doc_spans if span["kind"] == "random"]
        for doc_spans in actual
    ] == expected
    assert 100 < sum(map(len, expected)) < sum(map(len, candidates)) - 100
