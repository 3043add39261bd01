"""Decoders for the encodings and compression formats that can obfuscate a secret in text.

Each decoder takes a text and yields every layer it can decode, with a function that maps a span of
the layer back to the source text. Invalid UTF-8 bytes are preserved as lone surrogates.
"""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import cache, partial
from itertools import accumulate
from typing import NamedTuple

Span = tuple[int, int]

_PERCENT_ESCAPE = re.compile(
    r"%[0-9A-Fa-f]{2}(?:(?<=%[C-Fc-f].)(?:%[89ABab][0-9A-Fa-f]){1,3})?"
)
# Matches backslash escapes, HTML character references, invisible characters, and fullwidth,
# circled or mathematical homoglyphs of ASCII.
_OBFUSCATED_CHAR = re.compile(
    r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|[\"'/\\])"
    r"|&(?:#[0-9]{1,6}|#[xX][0-9A-Fa-f]{1,5}|quot|apos|amp|equals|colon|nbsp);"
    r"|[\xa0\xad\u200b-\u200d\u2060\ufeff\u24b6-\u24e9\uff01-\uff5e\U0001d400-\U0001d7ff]"
)
# At least 12 bytes in the standard or URL-safe alphabet, with optional MIME-style line wrapping.
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*", re.ASCII)
_LINE_BREAK = re.compile(r"\r?\n")
_STANDARD_ALPHABET = str.maketrans("-_", "+/")
_PRINTABLE_RUN = re.compile(r"[^\x00-\x1f\udc80-\udcff]{12}")
# Magic bytes and decompressor factory for each compression format.
_COMPRESSION_FORMATS = {
    "gzip": (re.compile(rb"\x1f\x8b\x08"), partial(zlib.decompressobj, 31)),
    "zlib": (re.compile(rb"\x78[\x01\x5e\x9c\xda]"), zlib.decompressobj),
    "bzip2": (re.compile(rb"BZh[1-9]1AY&SY"), bz2.BZ2Decompressor),
    "xz": (re.compile(rb"\xfd7zXZ\x00"), lzma.LZMADecompressor),
}
_CHUNK_BYTES = 256


class DecodedLayer(NamedTuple):
    """Decoded text, the name of its encoding, and a mapping from its spans to source spans."""

    wrapping: str
    text: str
    outward: Callable[[int, int], Span]


def decode_layers(text: str, max_bytes: int) -> Iterator[DecodedLayer]:
    """Yield every layer one decoding step deep. Each decompressed layer is capped at `max_bytes`."""
    yield from _unescaped_layers("url", _PERCENT_ESCAPE, _decode_percent_escape, text)
    yield from _unescaped_layers("unicode", _OBFUSCATED_CHAR, _deobfuscate_char, text)
    yield from _base64_layers(text)
    yield from _compressed_layers(text, max_bytes)


def to_bytes(text: str) -> bytes:
    """Encode a layer's text as UTF-8, restoring surrogate-escaped bytes."""
    return text.encode("utf-8", "surrogateescape")


def _to_text(data: bytes) -> str:
    return data.decode("utf-8", "surrogateescape")


def _lazy_byte_offsets(text: str) -> Callable[[], list[int]]:
    """Return a cached function that lazily computes the byte offset of each character."""
    return cache(
        lambda: list(accumulate((len(to_bytes(char)) for char in text), initial=0))
    )


def _decode_percent_escape(escape: str) -> str:
    return _to_text(bytes.fromhex(escape.replace("%", "")))


def _deobfuscate_char(disguised: str) -> str:
    if disguised[0] == "&":
        return html.unescape(disguised)
    if len(disguised) == 2:
        return disguised[1]
    if disguised[0] == "\\":
        character = chr(int(disguised[2:], 16))
        return disguised if unicodedata.category(character) == "Cs" else character
    is_invisible = unicodedata.category(disguised) == "Cf"
    return "" if is_invisible else unicodedata.normalize("NFKC", disguised)


def _unescaped_layers(
    encoding: str, pattern: re.Pattern, decode: Callable[[str], str], text: str
) -> Iterator[DecodedLayer]:
    layer = _decode_matches(encoding, pattern, decode, text)
    if layer.text != text:
        yield layer


def _decode_matches(
    encoding: str, pattern: re.Pattern, decode: Callable[[str], str], text: str
) -> DecodedLayer:
    """Decode each match within the full text, so that partially escaped secrets stay contiguous."""
    starts, replacements = [0], [(0, 0, 0)]

    def replace(match: re.Match) -> str:
        decoded = decode(match[0])
        last_end, _, last_source_end = replacements[-1]
        starts.append(last_end + match.start() - last_source_end)
        replacements.append((starts[-1] + len(decoded), *match.span()))
        return decoded

    def to_source_span(offset: int) -> Span:
        end, source_start, source_end = replacements[bisect_right(starts, offset) - 1]
        if offset < end:
            return source_start, source_end
        return source_end + offset - end, source_end + offset - end + 1

    decoded_text = pattern.sub(replace, text)
    return DecodedLayer(
        encoding,
        decoded_text,
        lambda start, end: (to_source_span(start)[0], to_source_span(end - 1)[1]),
    )


def _base64_layers(text: str) -> Iterator[DecodedLayer]:
    for match in _BASE64.finditer(text):
        encoded = "".join(match[0].split()).translate(_STANDARD_ALPHABET)
        # The match may start with unrelated characters, so try all four alignments.
        for alignment in range(4):
            valid_end = len(encoded) - ((len(encoded) - alignment) % 4 == 1)
            data = binascii.a2b_base64(encoded[alignment:valid_end] + "==")
            decoded = _to_text(data)
            if _PRINTABLE_RUN.search(decoded) or any(
                m.search(data) for m, _ in _COMPRESSION_FORMATS.values()
            ):
                yield DecodedLayer(
                    "base64", decoded, _base64_span_mapper(match, alignment, decoded)
                )


def _base64_span_mapper(
    match: re.Match, alignment: int, decoded: str
) -> Callable[[int, int], Span]:
    single_line = _decode_matches("lines", _LINE_BREAK, lambda _: "", match[0])
    offsets = _lazy_byte_offsets(decoded)

    def to_source_span(start: int, end: int) -> Span:
        source_start = offsets()[start] * 4 // 3
        source_end = (offsets()[end] * 4 + 2) // 3
        source_start, source_end = single_line.outward(
            alignment + source_start, alignment + source_end
        )
        return match.start() + source_start, match.start() + source_end

    return to_source_span


def _compressed_layers(text: str, max_bytes: int) -> Iterator[DecodedLayer]:
    data = to_bytes(text)
    offsets = _lazy_byte_offsets(text)

    def get_stream_span(byte_start: int, byte_end: int, *_: int) -> Span:
        return bisect_right(offsets(), byte_start) - 1, bisect_right(
            offsets(), byte_end - 1
        )

    for name, (magic, decompressor_factory) in _COMPRESSION_FORMATS.items():
        for header in magic.finditer(data):
            start = header.start()
            content, length = _decompress_stream(
                decompressor_factory, memoryview(data)[start:], max_bytes
            )
            if content:
                yield DecodedLayer(
                    name,
                    _to_text(content),
                    partial(get_stream_span, start, start + length),
                )


def _decompress_stream(
    decompressor_factory: Callable, data: memoryview, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the leading stream up to any corruption; return its content and bytes consumed.

    Input is fed in chunks because decompressors copy any unused input. Passing all the remaining
    text at every false-positive header, such as the `x^` in a formula, would take quadratic time.
    """
    decompressor = decompressor_factory()
    content = bytearray()
    consumed = 0
    with suppress(zlib.error, lzma.LZMAError, OSError):
        while (
            consumed < len(data) and len(content) < max_bytes and not decompressor.eof
        ):
            chunk = data[consumed : consumed + _CHUNK_BYTES]
            content += decompressor.decompress(chunk, max_bytes - len(content))
            consumed += len(chunk) - len(decompressor.unused_data)
    return bytes(content), consumed
