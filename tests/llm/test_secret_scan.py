"""Tests for detecting secrets in plaintext and nested encodings. All credentials are fake and grant no access."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from urllib.parse import quote, quote_plus

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_rows, collect_results
from tillstar.llm import jobs, secret_scan
from tillstar.llm.secret_scan import find_secrets, scan

SECRET = "password = 'made-up-for-tests'"
DECODE_BUDGET = 1 << 20
ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "escapes": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "references": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "wide": lambda text: chr(0x200B).join(
        chr(ord(c) + 0xFEE0) if "!" <= c <= "~" else c for c in text
    ),
    "hex": lambda text: text.encode().hex().upper(),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "folded": lambda text: base64.encodebytes(text.encode()).decode().strip(),
    "gzip": lambda text: base64.urlsafe_b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    "zlib in bzip2": lambda text: base64.b64encode(
        bz2.compress(zlib.compress(text.encode()))
    ).decode(),
    "xz": lambda text: base64.b64encode(lzma.compress(text.encode())).decode(),
}
EXTRA_ENCODERS = {
    "form": quote_plus,
    "raw deflate": lambda text: base64.b64encode(
        zlib.compress(text.encode(), wbits=-zlib.MAX_WBITS)
    ).decode(),
    "zstandard": lambda text: base64.b64encode(
        pa.compress(f"{text} {'tests made up ' * 9}".encode(), "zstd")
    ).decode(),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_plaintext_secrets_match_reference_patterns():
    rng = random.Random(1)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABCDEF",
        "0123456789abcdef",
        " ",
        "🐈",
        "%41",
        "\n",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=14))
        assert [
            span[:3] for span in scan(text, DECODE_BUDGET) if not span[3]
        ] == reference_spans(text)


@pytest.mark.parametrize("seed", range(60))
def test_secret_in_nested_encodings_maps_to_source_offsets(seed):
    rng, encoded = random.Random(seed), SECRET
    for name in rng.choices(list(ENCODERS), k=1 + seed % 4):
        encoded = ENCODERS[name](encoded)
    prefix = "🐈 first line\n100% of it: "
    spans = [
        span
        for span in scan(f"{prefix}{encoded} after", DECODE_BUDGET)
        if span[0] == "assign"
    ]
    assert spans and all(
        len(prefix) <= start < end <= len(prefix + encoded) and layers
        for _, start, end, layers in spans
    )


@pytest.mark.parametrize("inner", EXTRA_ENCODERS)
def test_decodes_form_raw_deflate_and_zstandard_inside_any_encoding(inner):
    for outer in (str, *ENCODERS.values(), *EXTRA_ENCODERS.values()):
        layers = [
            span[3]
            for span in scan(outer(EXTRA_ENCODERS[inner](SECRET)), DECODE_BUDGET)
            if span[0] == "assign"
        ]
        assert layers and all(layers)


def test_plus_decodes_to_space_only_around_escaped_separator():
    assert scan("x=1&token++%3D+%22made+up+value", DECODE_BUDGET) == [
        ("assign", 4, 31, ["escapes"])
    ]
    assert scan("%41" + "+" * 200_000, DECODE_BUDGET) == []


def test_escape_offsets_are_exact_and_duplicate_payloads_are_all_reported():
    assert scan("a%20b token%253Dmade-up-value c", DECODE_BUDGET) == [
        ("assign", 6, 29, ["escapes"] * 2)
    ]
    encoded = ENCODERS["base64"](SECRET)
    assert [span[1] for span in scan(f"{encoded} x/{encoded}", DECODE_BUDGET)] == [
        0,
        len(encoded) + 1,
    ]


@pytest.mark.parametrize("packer", ["gzip", "raw deflate", "zstandard"])
def test_decompression_bomb_is_reported_as_opaque(packer):
    bomb = (ENCODERS | EXTRA_ENCODERS)[packer](" " * 20 * DECODE_BUDGET)
    assert scan(bomb, DECODE_BUDGET) == [
        ("opaque", 0, len(bomb), ["base64", "compressed"])
    ]


def test_scan_terminates_when_content_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(secret_scan, "_plain", lambda escape: escape)
    assert scan("%41", DECODE_BUDGET) == []


def test_find_secrets_handles_edge_cases_and_long_documents(spark):
    rows = [(n, encode(SECRET)) for n, encode in enumerate(ENCODERS.values())] + [
        (50, "é " * 500_000 + SECRET),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_results(find_secrets(make_documents(spark, rows)), rows, "secrets")
    assert actual == {
        doc_id: (scan(text or "", DECODE_BUDGET),) for doc_id, text in rows
    }
    assert actual[50] == ([("assign", 1_000_000, 1_000_029, [])],) and actual[900] == (
        [],
    )
    assert find_secrets(make_documents(spark, [])).isEmpty()


def test_secret_spans_job_on_realistic_documents(spark, small_dir):
    actual = {
        row.doc_id: row[1:] for row in jobs.secret_spans(spark, small_dir).collect()
    }
    assert any(row[0] for row in actual.values())
    for doc_id, text in read_rows(small_dir, "SELECT doc_id, text FROM documents"):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert actual[doc_id] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
