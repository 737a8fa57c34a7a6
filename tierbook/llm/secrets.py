"""Credentials left in texts; weak candidates count only beside a complementary part."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.llm.tables import id_and_text, read_table
from tierbook.llm.words import text_slices

#: Span kinds in the order in which equal starts are listed.
KINDS = ["assign", "access", "hex", "opaque", "account", "endpoint"]
#: Parts of one credential lie in the same paragraph, at most so many characters apart.
SCOPE = 200

_STRONG = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
_WEAK = [
    ("opaque", re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}")),
    ("account", re.compile(r"""(?:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}""", re.IGNORECASE | re.ASCII)),
    ("endpoint", re.compile(r"[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?(?![0-9.])")),
]
#: A weak span counts if one of these kinds stands in its scope.
_COMPLEMENTS = {"opaque": {"access", "account", "endpoint"}, "account": {"assign", "hex", "opaque"}, "endpoint": {"assign", "access", "hex", "opaque"}}

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """Spans that are reported wherever they stand: assignments to telling names, access keys, long hexadecimal numbers."""
    return [
        (match.start(), match.end(), kind)
        for kind, pattern, group, least in _STRONG
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]


def joined_spans(spans: list[Span]) -> list[Span]:
    """Sorted spans with overlapping ones joined; a joined span has the kind of its first part."""
    joined: list[Span] = []
    for start, end, kind in spans:
        if joined and start < joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]), joined[-1][2])
        else:
            joined.append((start, end, kind))
    return joined


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak spans with a complementary part in their scope, found by an interval join along the text.

    A weak span inside a strong one is part of it. An endpoint and an account alone
    are no credential.
    """
    spans = sorted(strong)
    solid = joined_spans(spans)
    ends = [end for _, end, _ in solid]
    weak = []
    for kind, pattern in _WEAK:
        for match in pattern.finditer(text):
            near = int(np.searchsorted(ends, match.start(), "right")) if ends else 0
            if near == len(solid) or solid[near][0] >= match.end():
                weak.append((match.start(), match.end(), kind))
    if not weak:
        return []
    parts = sorted(spans + weak)
    found = set()
    for i, (start, end, kind) in enumerate(parts):
        for other in parts[i + 1 :]:
            if other[0] > end + SCOPE or text.find("\n\n", end, other[0]) >= 0:
                break
            for one, two in (((start, end, kind), other), (other, (start, end, kind))):
                if two[2] in _COMPLEMENTS.get(one[2], ()):
                    found.add(one)
    return sorted(found)


def secret_spans(text: str) -> list[Span]:
    """All spans by start, then kind: strong ones and linked weak ones."""
    strong = strong_spans(text)
    return sorted({*strong, *linked_spans(text, strong)}, key=lambda span: (span[0], KINDS.index(span[2])))


def covered_spans(text: str) -> list[Span]:
    """The reported spans with overlapping ones joined."""
    return joined_spans(secret_spans(text))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Returns doc_id and spans (kind, start, end in characters, end exclusive), one row per input row.

    `documents` has doc_id and text. Null and empty texts have no spans. Whole
    texts are searched; the parts of one credential are joined within a paragraph.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = [[{"kind": kind, "start": start, "end": end} for start, end, kind in secret_spans(text)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind_type)], names=["doc_id", "spans"])

    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return id_and_text(documents).mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def redact_secrets(documents: DataFrame) -> DataFrame:
    """Replaces every reported span of `text` by its kind in brackets, and sets n_chars where the table has it.

    Overlapping spans are replaced as one. All rows and columns stay; null texts stay null.
    """
    kind = documents.schema

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts = batch.schema.get_field_index("text"), []
            for text in batch.column("text").to_pylist():
                for start, end, name in reversed(covered_spans(text or "")):
                    text = f"{text[:start]}[{name}]{text[end:]}"
                texts.append(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    redacted = documents.mapInArrow(redact, kind)
    return redacted.withColumn("n_chars", F.char_length("text").cast(kind["n_chars"].dataType)) if "n_chars" in documents.columns else redacted


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of secrets of each kind, and where they stand."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(KINDS[:3]))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
