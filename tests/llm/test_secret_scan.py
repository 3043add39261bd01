"""Tests for secret scanning through nested encodings. All credentials here are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from urllib.parse import quote

from tests.comparison import assert_same_rows
from tests.llm.builders import documents, make_numbered_docs, words
from tillbook.llm import queries
from tillbook.llm.secret_scan import scan_secrets
from tillbook.sources.parquet import read_table

SECRET = "password=not-a-real-one"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def b64(data):
    return (
        base64.b64encode(data if isinstance(data, bytes) else data.encode())
        .decode()
        .strip("=")
    )


def collect_findings(spark, texts):
    """Return each text's findings as (kind, source substring, encoding layers) tuples."""
    rows = sorted(scan_secrets(make_numbered_docs(spark, texts)).collect())
    assert all(row.complete for row in rows)
    return [
        [(kind, text[start:end], layers) for kind, start, end, layers in row.secrets]
        for text, row in zip(texts, rows, strict=True)
    ]


def test_plaintext_secrets_match_detection_rules(spark):
    digits = "0123456789abcdef" * 2
    expected = {
        f'😀 API_Key" : "{digits}"': [
            ("assign", f'API_Key" : "{digits}'),
            ("hex", digits),
        ],
        f"x{ACCESS_KEY}x {ACCESS_KEY[:-1]}": [("access", ACCESS_KEY)],
        f"token=short {digits[:23]}": [],
        "token=token :consumed": [],
        "to\N{KELVIN SIGN}en=abcdefgh": [],
    }
    findings = collect_findings(spark, list(expected))
    assert findings == [
        [(*secret, []) for secret in secrets] for secrets in expected.values()
    ]


def test_decodes_each_encoding_and_maps_spans_to_source(spark):
    data = SECRET.encode() + b" " * 50
    fullwidth = "".join(chr(ord(character) + 0xFEE0) for character in SECRET)
    encoded = {
        quote(SECRET): ["url"],
        quote(quote(quote(SECRET))): ["url"] * 3,
        "\\u0070ass\\x77ord&#61;not-a-real-on&#x65;": ["unicode"],
        "pass\u200bword=not-a-real-one": ["unicode"],
        quote(fullwidth): ["url", "unicode"],
        b64(SECRET): ["base64"],
        b64(b64(quote(SECRET))): ["base64", "base64", "url"],
        b64(gzip.compress(data)): ["base64", "gzip"],
        b64(bz2.compress(data)): ["base64", "bzip2"],
        b64(lzma.compress(data)): ["base64", "xz"],
        b64(bz2.compress(b64(zlib.compress(data)).encode())): [
            "base64",
            "bzip2",
            "base64",
            "zlib",
        ],
        "".join(f"%{byte:02x}" for byte in gzip.compress(data)): ["url", "gzip"],
    }
    findings = collect_findings(
        spark, [f"é😀 50%20off {text} and so on" for text in encoded]
    )
    assert findings == [[("assign", text, layers)] for text, layers in encoded.items()]


def test_base64_span_covers_only_the_secret_across_line_breaks(spark):
    payload = ("é" * 25 + f" {ACCESS_KEY}0 and more to come").encode()
    secret = b64(f"{ACCESS_KEY}0")
    prefixed, multiline = collect_findings(
        spark, [f"path/{b64(payload)}", base64.encodebytes(payload).decode()]
    )
    assert prefixed == [("access", secret, ["base64"])]
    assert multiline == [("access", f"{secret[:8]}\n{secret[8:]}", ["base64"])]


def test_decodes_deep_nesting_and_deduplicates_layers(spark):
    nested = "password%" + "25" * 40 + "3Dnot-a-real-one"
    (findings,) = collect_findings(spark, [f"&{'amp;' * 40} {nested}"])
    assert findings == [("assign", nested, ["url"] * 41), ("hex", "25" * 40 + "3", [])]


def test_reports_every_occurrence_of_an_encoded_secret(spark):
    assert collect_findings(spark, [f"{b64(SECRET)} " * 3]) == [
        [("assign", b64(SECRET), ["base64"])] * 3
    ]


def test_decompression_bomb_marks_scan_incomplete_and_keeps_plaintext_findings(spark):
    bomb = f"{SECRET} {b64(bz2.compress(b' ' * 5_000_000))}"
    (row,) = scan_secrets(
        make_numbered_docs(spark, [bomb]), unwrapped_chars=1000
    ).collect()
    assert not row.complete and row.secrets == [("assign", 0, len(SECRET), [])]


def test_scans_long_compressed_stream_until_end_or_corruption(spark):
    filler = " ".join(words(random.Random(0), 2000))
    codecs = {"gzip": gzip, "zlib": zlib, "bzip2": bz2, "xz": lzma}
    encoded = {
        b64(codec.compress(f"{filler} {SECRET}".encode())): name
        for name, codec in codecs.items()
    }
    # This stream's checksum is deliberately corrupted.
    encoded[b64(gzip.compress(f"{SECRET} {filler}".encode())[:-8] + bytes(8))] = "gzip"
    *intact, [(kind, matched_text, layers)] = collect_findings(spark, list(encoded))
    assert (
        intact
        == [[("assign", text, ["base64", name])] for text, name in encoded.items()][:-1]
    )
    assert (kind, layers) == ("assign", ["base64", "gzip"]) and [*encoded][
        -1
    ].startswith(matched_text)


def test_handles_edge_case_rows_and_malformed_encodings(spark):
    malformed = "%ff%e2%82 \\ud800 &#xD800; &#0; \u200b " + b64(
        gzip.compress(b"x" * 99)[:14]
    )
    long_text = "plain words " * 200_000
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, malformed),
        (3, "\u200b"),
        (3, "x^2 + y " * 20_000),
    ]
    rows.append((4, long_text + ACCESS_KEY))
    expected = [(doc_id, [], True) for doc_id, _ in rows[:-1]]
    expected.append((4, [("access", len(long_text), len(long_text) + 20, [])], True))
    assert_same_rows(scan_secrets(documents(spark, rows)), expected)
    assert scan_secrets(documents(spark, [])).collect() == []


def test_corpus_digests_match_reference_regex_scan(spark, medium_dir):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = []
    for doc_id, text, *_ in read_table(spark, medium_dir, "documents").collect():
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda s: s[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in rules]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_same_rows(
        queries.secret_spans(spark, medium_dir).drop("spans", "complete"), expected
    )
