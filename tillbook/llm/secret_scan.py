"""Detect credentials in text, including inside nested URL, Unicode, base64 and compression layers.

A worklist starts with the original text. Each layer is scanned and then decoded, until no new
layers are produced. A match in an inner layer is mapped back through each enclosing layer to its
character span in the document. Scanning is a narrow transformation, with no shuffle.
"""

import hashlib
import re
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.llm.wrappings import DecodedLayer, Span, to_bytes, decode_layers


class SecretRule(NamedTuple):
    """Detection rule: leftmost, non-overlapping matches with at least `min_chars` in `group`."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_chars: int = 1

    def spans(self, text: str) -> Iterator[Span]:
        """Return the span of each full match, which for an assignment includes the key name."""
        matches = self.pattern.finditer(text)
        return (
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_chars
        )


_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = (
    SecretRule(
        "assign",
        re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
        group=2,
        min_chars=6,
    ),
    SecretRule("access", re.compile(r"AKIA[A-Z0-9]{16,}")),
    SecretRule("hex", re.compile(r"[0-9a-f]{24,}")),
)

# Per-document budget for all decoded layers: this base size plus a multiple of the document length.
MAX_DECODED_CHARS = 16_000_000
_MAX_EXPANSION_RATIO = 32

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)
_REPORT_TYPE = pa.struct({"secrets": pa.list_(_FINDING_TYPE), "complete": pa.bool_()})


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    unwrapped_chars: int = MAX_DECODED_CHARS,
) -> DataFrame:
    """Scan each row and return its `doc_id`, its `secrets` and whether the scan was `complete`.

    Each secret has a `kind`, a `start` and exclusive `end` offset in code points, and its encoding
    `layers`, outermost first (empty for plaintext). Secrets are ordered by start, then by rule.
    A scan is incomplete only if the text exceeds its decoding budget, as a decompression bomb
    would; such rows should be quarantined. Null text is treated as empty, duplicate rows are each
    reported, and other columns are ignored.
    """

    @F.arrow_udf(from_arrow_type(_REPORT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        reports = [
            _scan_document(text.as_py() or "", rules, unwrapped_chars) for text in texts
        ]
        return pa.array(reports, _REPORT_TYPE)

    return docs.select("doc_id", scan("text").alias("report")).select(
        "doc_id", "report.*"
    )


def format_spans(secrets: Column) -> Column:
    """Format secrets as a comma-separated string of `kind:start:end` entries."""
    spans = F.transform(
        secrets, lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end)
    )
    return F.array_join(spans, ",")


def _scan_document(
    document: str, rules: Sequence[SecretRule], unwrapped_chars: int
) -> dict:
    budget = unwrapped_chars + _MAX_EXPANSION_RATIO * len(document)
    findings: dict[tuple[int, int, int], list[str]] = {}
    # Deduplicate layers by source span and content to skip cycles and reordered decodings.
    seen: set[tuple[Span, bytes]] = set()
    worklist: deque[tuple[str, tuple[DecodedLayer, ...]]] = deque([(document, ())])
    while worklist:
        text, path = worklist.popleft()
        for rule_index, rule in enumerate(rules):
            for span in rule.spans(text):
                start, end = _to_document_span(span, path)
                findings.setdefault(
                    (start, rule_index, end), [layer.wrapping for layer in path]
                )

        for layer in decode_layers(text, budget + 1) if budget >= 0 else ():
            content = to_bytes(layer.text)
            budget -= len(content)
            if content:
                source_span = _to_document_span((0, len(layer.text)), (*path, layer))
                dedup_key = source_span, hashlib.sha256(content).digest()
                if dedup_key not in seen:
                    seen.add(dedup_key)
                    worklist.append((layer.text, (*path, layer)))
            if budget < 0:
                break

    # Drop encoded findings that are contained in an earlier finding of the same rule.
    secrets, max_end_by_rule = [], [0] * len(rules)
    for (start, rule_index, end), layers in sorted(findings.items()):
        if not layers or end > max_end_by_rule[rule_index]:
            secrets.append((rules[rule_index].kind, start, end, layers))
            max_end_by_rule[rule_index] = max(end, max_end_by_rule[rule_index])
    return {"secrets": secrets, "complete": budget >= 0}


def _to_document_span(span: Span, path: Sequence[DecodedLayer]) -> Span:
    for layer in reversed(path):
        span = layer.outward(*span)
    return span
