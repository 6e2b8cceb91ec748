"""Detect credentials in text, including under nested URL, Unicode, base64, hex and compression layers.

The scan uses a worklist seeded with the document. Each layer is scanned, and any decodable content is enqueued as
a new layer that tracks its source span in the document. Layers are deduplicated by content and source span, so
the scan terminates even for data that decodes to itself.
"""

import binascii
import bz2
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from html import unescape
from typing import Self
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillstar.llm.documents import sanitize_utf8

# Secret kind -> (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Kind reported for a span whose decoded size exceeds the scan budget, so it cannot be verified as clean.
OPAQUE = "opaque"

ESCAPE_PATTERN = re.compile(
    r"%[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}|%[0-7][0-9A-Fa-f]"
    r"|[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}|\\x[0-9A-Fa-f]{2}|\\[\\/\"'nr]"
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|apos|colon|equals|quot);"
    "|[\u00a0\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]"
)
# Form encoding writes spaces as plus signs. Only those next to an escaped `:` or `=` matter, and are never base64.
ESCAPE_OR_SPACES_PATTERN = re.compile(
    rf"{ESCAPE_PATTERN.pattern}|\+(?<=%3[ADad]\+)\+*|\+(?<!\+\+)\+*+(?=%3[ADad])"
)
# The shortest secret takes 19 base64 characters. Full-length lines may wrap onto the next line.
BASE64_PATTERN = re.compile(
    r"[A-Za-z0-9+/_-]{19,}(?:(?<=[A-Za-z0-9+/]{60})\r?\n[A-Za-z0-9+/]+)*={0,2}"
)
HEX_PATTERN = re.compile(r"[0-9A-Fa-f]{28,}")
BASE64_TRANSLATION = str.maketrans("-_", "+/", "\r\n=")
# Magic bytes for Zstandard, gzip and zlib, bzip2, and xz. Raw deflate has none.
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
DECOMPRESSORS = {
    (
        b"\x1f\x8b",
        b"\x78\x01",
        b"\x78\x5e",
        b"\x78\x9c",
        b"\x78\xda",
    ): lambda: zlib.decompressobj(32 + zlib.MAX_WBITS),
    (b"BZh",): bz2.BZ2Decompressor,
    (b"\xfd7zXZ",): lambda: lzma.LZMADecompressor(memlimit=128 << 20),
}
COMPILED_SECRET_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), *rest)
    for kind, (pattern, *rest) in SECRET_PATTERNS.items()
}
# Text that does not match this pattern contains no secrets and nothing to decode.
PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _, _ in SECRET_PATTERNS.values()),
        ESCAPE_PATTERN.pattern,
        "[A-Za-z0-9+/_-]{19}",
    ]
)
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "layers": pa.list_(pa.string()),
    }
)


def find_secrets(docs: DataFrame, max_decoded_bytes: int = 64 << 20) -> DataFrame:
    """Add a `secrets` column with each finding's `kind`, `start`, `end` and encoding `layers`.

    Offsets are in code points of `text`, and findings are sorted by start, then kind. A plaintext secret has no
    layers; an encoded one spans its escape sequences or the entire encoded run that contains it. Each row is
    scanned in full and independently, and null text yields no findings. To guard against decompression bombs,
    decoded output per document is limited to `max_decoded_bytes` plus 16 times its length; spans that exceed the
    budget are reported as `opaque`. An existing `secrets` column is overwritten.
    """

    @arrow_udf(
        "array<struct<kind: string, start: int, end: int, layers: array<string>>>"
    )
    def scan_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        findings = [
            scan(text.as_py(), max_decoded_bytes) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
        return pa.array(findings, pa.list_(SPAN_TYPE))

    return docs.withColumn("secrets", scan_batch(sanitize_utf8()))


@dataclass(frozen=True, eq=False)
class _DecodedLayer:
    """A layer of decoded content. `edits` holds (start, end, parent start, parent end) for each decoded span."""

    content: str | bytes
    name: str = ""
    parent: Self | None = None
    edits: tuple[tuple[int, int, int, int], ...] = ()

    def child(self, name: str, content: str | bytes, start: int, end: int) -> Self:
        return _DecodedLayer(content, name, self, ((0, len(content), start, end),))

    def trace(self, start: int, end: int) -> tuple[int, int, list[str]]:
        """Map a span in this layer to document offsets and return them with the layer names, outermost first."""
        layer, layer_names = self, []
        while layer.parent:
            start = layer._source(start)[0]
            end = layer._source(end - 1)[1]
            layer_names += [layer.name] if layer.name else []
            layer = layer.parent
        return start, end, layer_names[::-1]

    def _source(self, pos: int) -> tuple[int, int]:
        _, end, source_start, source_end = self.edits[
            bisect_right(self.edits, pos, key=lambda edit: edit[0]) - 1
        ]
        return (
            (source_start, source_end)
            if pos < end
            else (source_end + pos - end, source_end + pos - end + 1)
        )


def scan(text: str, max_decoded_bytes: int) -> list[tuple[str, int, int, list[str]]]:
    """Return (kind, start, end, layers) for each secret in `text`, keeping the least nested of duplicate spans."""
    findings = {}
    seen = set()
    budget = max_decoded_bytes + 16 * len(text)
    worklist = deque([_DecodedLayer(text)])
    while worklist:
        layer = worklist.popleft()
        for kind, start, end in _find_matches(layer.content):
            start, end, layer_names = layer.trace(start, end)
            findings.setdefault((kind, start, end), layer_names)
        for child in (
            _unpack_layer(layer, budget)
            if isinstance(layer.content, bytes)
            else _decode_layer(layer)
        ):
            start, end, layer_names = child.trace(0, len(child.content))
            if len(child.content) > budget:
                findings.setdefault((OPAQUE, start, end), layer_names)
            elif child.content and (child.content, start, end) not in seen:
                seen.add((child.content, start, end))
                worklist.append(child)
                budget -= len(child.content)
    kind_ranks = {kind: rank for rank, kind in enumerate([*SECRET_PATTERNS, OPAQUE])}
    return [
        (*span, findings[span])
        for span in sorted(
            findings, key=lambda span: (span[1], kind_ranks[span[0]], span[2])
        )
    ]


def _find_matches(content: str | bytes) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in (
        COMPILED_SECRET_PATTERNS.items() if isinstance(content, str) else ()
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(content)
            if len(match[group]) >= min_length
        )


def _decode_layer(layer: _DecodedLayer) -> Iterator[_DecodedLayer]:
    """Yield the text with one level of URL and Unicode escapes decoded, then its decoded base64 and hex runs."""
    text = layer.content
    if ESCAPE_PATTERN.search(text):
        yield _unescape_layer(layer)
    for base64_match in BASE64_PATTERN.finditer(text):
        for hex_match in HEX_PATTERN.finditer(text, *base64_match.span()):
            yield layer.child(
                "hex",
                bytes.fromhex(hex_match[0][: len(hex_match[0]) // 2 * 2]),
                *hex_match.span(),
            )
        # The match may include an unrelated prefix, such as a path, so try all four base64 alignments.
        encoded = base64_match[0].translate(BASE64_TRANSLATION)
        for offset in range(0 if encoded[1:].islower() else 4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            yield layer.child(
                "base64", binascii.a2b_base64(aligned + "=="), *base64_match.span()
            )


def _unescape_layer(layer: _DecodedLayer) -> _DecodedLayer:
    parts = []
    edits = [(0, 0, 0, 0)]
    output_length = 0
    pos = 0
    for match in ESCAPE_OR_SPACES_PATTERN.finditer(layer.content):
        decoded = _plain(match[0])
        output_length += match.start() - pos + len(decoded)
        parts += layer.content[pos : match.start()], decoded
        edits.append((output_length - len(decoded), output_length, *match.span()))
        pos = match.end()
    return _DecodedLayer(
        "".join(parts) + layer.content[pos:], "escapes", layer, tuple(edits)
    )


def _plain(escape: str) -> str:
    if escape[0] == "+":
        return " " * len(escape)
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if escape[0] == "&":
        return unescape(escape)
    if escape[1] in "uUx":
        return chr(int(escape[2:].strip("{}"), 16))
    return (
        unquote(escape)
        if escape[0] == "%"
        else {"n": "\n", "r": "\r"}.get(escape[1], escape[1])
    )


def _unpack_layer(layer: _DecodedLayer, budget: int) -> Iterator[_DecodedLayer]:
    """Yield any decompressed content, capped at `budget + 1` bytes, then the layer's bytes decoded as text."""
    data = layer.content
    with suppress(zlib.error, lzma.LZMAError, OSError):
        for name, content in zip(("compressed", ""), _decompress(data, budget + 1)):
            yield layer.child(name, content, 0, len(data))
    # Only ASCII matters here, so UTF-16 can be decoded as UTF-8 once its null bytes are stripped.
    is_utf16 = 3 * data.count(0) > len(data)
    yield layer.child(
        "",
        (data.replace(b"\0", b"") if is_utf16 else data).decode(errors="replace"),
        0,
        len(data),
    )


def _decompress(data: bytes, max_bytes: int) -> tuple[bytes, bytes]:
    """Decompress the stream at the start of `data`; return up to `max_bytes` of output and any trailing data."""
    if data.startswith(ZSTD_MAGIC):
        return pa.input_stream(pa.py_buffer(data), "zstd").read(max_bytes), b""
    matched_factory = next(
        (factory for magic, factory in DECOMPRESSORS.items() if data.startswith(magic)),
        None,
    )
    decompressor = (
        matched_factory() if matched_factory else zlib.decompressobj(-zlib.MAX_WBITS)
    )
    content = decompressor.decompress(data, max_bytes)
    # Random bytes often parse as the start of a raw deflate stream, but rarely as a complete one.
    is_compressed = (
        matched_factory
        or len(content) == max_bytes
        or (decompressor.eof and not decompressor.unused_data)
    )
    return (content, decompressor.unused_data) if is_compressed else (b"", b"")
