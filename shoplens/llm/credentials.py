"""Detect credentials and use corpus-wide ownership to distinguish copied examples from leaks.

A tutorial key appears in the repositories of many unrelated owners, whereas a leaked key is
confined to its owner, however often it is repeated. Only hashes of the values are stored.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns
from shoplens.llm.bloom import might_contain
from shoplens.llm.corpus import document_key, materialize
from shoplens.operators.common.lookups import join_lookup

# Private key line separators: whitespace in a key file, or escaped newlines in a string literal.
_SEPARATOR_PATTERN = r"(?:\s|\\[rn])+"
# (kind, pattern, minimum value length). Each pattern's only capture group is the value.
_CREDENTIAL_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
    (
        "vendor",
        r"\b((?:gh[pousr]_|github_pat_|xox[abprs]-|[sr]k_live_|AIza)[\w-]+)",
        24,
    ),
    ("bearer", r"\bBearer +([\w.~+/=-]+)", 20),
    ("url", r"://[^\s/:@]+:([^\s/@]+)@", 6),
    (
        "private_key",
        rf"BEGIN [A-Z ]{{0,12}}PRIVATE KEY-----{_SEPARATOR_PATTERN}([\w+/=]+(?:{_SEPARATOR_PATTERN}[\w+/=]+)*)",
        40,
    ),
)
KINDS = tuple(kind for kind, _, _ in _CREDENTIAL_PATTERNS)
BASE_KINDS = KINDS[:3]
REDACTED = "[REDACTED]"

_ANY_CREDENTIAL_PATTERN = "|".join(pattern for _, pattern, _ in _CREDENTIAL_PATTERNS)
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|placeholder|change_?me|your[_-]|xxxxx", re.I
)
_MIN_ENTROPY_BITS_PER_CHAR = 2.5
_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "shape": pa.int32(),
        "end": pa.int64(),
        "match_start": pa.int64(),
        "fingerprint": pa.binary(),
        "plausible": pa.bool_(),
    }
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Repository and owner column names, and the thresholds for detecting copied examples.

    A value is classified as an example if it has at least ``min_owners`` owners and
    ``min_repositories`` repositories. Null counts as a distinct value in either column.
    """

    repository: str = "doc_id"
    owner: str = "source"
    min_owners: int = 4
    min_repositories: int = 8


def find_credentials(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each candidate credential with its ``document``, ``kind``, offsets and ``verdict``.

    ``start`` and ``end`` are the value's code point offsets; ``match_start`` includes any prefix,
    such as ``password=``. Matches can overlap only if their kinds differ. ``verdict`` is
    ``example`` for a widely copied value, ``placeholder`` for an obviously fake one, and ``live``
    otherwise. ``owners`` and ``repositories`` are corpus-wide distinct counts for the value.
    """
    require_columns(docs, "doc_id", "text", ownership.repository, ownership.owner)
    extract_udf = F.arrow_udf(
        _extract_candidates,
        "array<struct<start long, shape int, end long, match_start long, fingerprint binary, "
        "plausible boolean>>",
    )
    candidates_df = materialize(
        docs.select(
            document_key().alias("document"),
            F.xxhash64(ownership.owner, ownership.repository).alias("repository"),
            F.xxhash64(ownership.owner).alias("owner"),
            "text",
        ).select("document", "repository", "owner", F.inline(extract_udf("text")))
    )
    ownership_counts_df = (
        candidates_df.groupBy("fingerprint", "owner")
        .agg(F.count_distinct("repository").alias("held"))
        .groupBy("fingerprint")
        .agg(F.count("*").alias("owners"), F.sum("held").alias("repositories"))
    )
    is_example = (F.col("owners") >= ownership.min_owners) & (
        F.col("repositories") >= ownership.min_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("plausible"), "live")
        .otherwise("placeholder")
    )
    return (
        join_lookup(candidates_df, materialize(ownership_counts_df), "fingerprint")
        .withColumns({"kind": F.lit(list(KINDS))[F.col("shape")], "verdict": verdict})
        .drop("repository", "owner", "plausible")
    )


def scan(docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()) -> DataFrame:
    """Return each row's ``doc_id`` and credential ``spans``, sorted by start, then ``KINDS`` order.

    Rows with null or duplicate IDs keep their own spans. Null or empty text has no spans.
    """
    return (
        docs.select(document_key().alias("document"))
        .join(
            _collect_spans_by_document(find_credentials(docs, ownership)),
            "document",
            "left",
        )
        .select("document.doc_id", F.coalesce("spans", F.array()).alias("spans"))
    )


def redact(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Replace live credentials with ``REDACTED``, merging overlapping spans.

    All rows and columns are preserved, and null text stays null. A Bloom filter limits the shuffle
    to texts that may contain a live credential.
    """
    live_spans_df = _collect_spans_by_document(
        find_credentials(docs, ownership).filter(F.col("verdict") == "live")
    )
    may_have_secret = might_contain(document_key(), live_spans_df.select("document"))
    masked_text = F.arrow_udf(_mask_spans, "string")("row.text", "spans")
    redacted_df = (
        docs.filter(may_have_secret)
        .select(document_key().alias("document"), F.struct("*").alias("row"))
        .join(live_spans_df, "document", "left")
        .select(F.col("row").withField("text", masked_text).alias("row"))
    )
    return docs.filter(~may_have_secret).union(redacted_df.select("row.*"))


def _collect_spans_by_document(findings_df: DataFrame) -> DataFrame:
    span = F.struct(
        "start",
        "shape",
        "end",
        "kind",
        "verdict",
        "owners",
        "repositories",
        "match_start",
    )
    return materialize(
        findings_df.groupBy("document").agg(
            F.sort_array(F.collect_set(span)).alias("spans")
        )
    )


def _extract_candidates(texts: pa.Array) -> pa.Array:
    candidates = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _ANY_CREDENTIAL_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        for kind_index, (_, pattern, min_length) in enumerate(_CREDENTIAL_PATTERNS):
            for match in re.finditer(pattern, text, re.ASCII):
                if len(value := match[1]) >= min_length:
                    digest = hashlib.sha256(
                        re.sub(_SEPARATOR_PATTERN, "", value).encode()
                    ).digest()[:16]
                    start, end = match.span(1)
                    candidates[row].append(
                        (
                            start,
                            kind_index,
                            end,
                            match.start(),
                            digest,
                            _is_plausible_secret(value),
                        )
                    )
    return pa.array(candidates, pa.list_(_CANDIDATE_TYPE))


def _is_plausible_secret(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY_BITS_PER_CHAR and not _PLACEHOLDER_PATTERN.search(
        value
    )


def _mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    masked_texts = []
    for text, row_spans in zip(texts.to_pylist(), spans.to_pylist()):
        parts, cursor = [], 0
        for span in row_spans or []:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], REDACTED]
            cursor = max(cursor, span["end"])
        masked_texts.append("".join([*parts, text[cursor:]]) if parts else text)
    return pa.array(masked_texts, pa.string())
