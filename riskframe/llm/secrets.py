"""Detect credentials in text and use ownership counts to distinguish live secrets from examples.

A key published by many unrelated owners was likely copied from documentation. A high-entropy key with a single owner
is probably in use. Only SHA-256 fingerprints of the candidates are shuffled or stored, never the values.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskframe.llm.documents import text_digest, pack_rows, unpack_rows, sanitize_text
from riskframe.llm.shards import apply_arrow_kernel
from riskframe.llm.spans import merge_spans, replace_spans, span
from riskframe.operators.joins import lookup_join, size_aware_lookup_join
from riskframe.sources.workspace import materialize

# Patterns by kind: assigned values, cloud access keys and long hex strings. The capture group is the secret value.
# A value that is too short is still consumed, so that no other assignment match starts inside it.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?:([A-Za-z0-9+/_.=-]{8,})|[A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}

# The base patterns plus the published formats of vendor tokens, JWTs, bearer tokens, URL passwords and private keys.
PATTERNS = {
    **BASE_PATTERNS,
    "vendor": r"\b((?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,})",
    "jwt": r"(?:^|[^A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,})",
    "bearer": r"\bBearer\x20+([A-Za-z0-9+/_.~=-]{20,})",
    "url": r"://[^\s/:@]+:([^\s/:@]{6,})@",
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s{0,8}([A-Za-z0-9+/][A-Za-z0-9+/=\s]{30,}[A-Za-z0-9+/=])",
}

# Substrings that mark a value as a placeholder.
PLACEHOLDER = re.compile(
    "example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx", re.IGNORECASE
)

EXAMPLE = "example"
LIVE = "live"
SHARED = "shared"
WEAK = "weak"
REDACTION = "[SECRET]"

_OFFSET_FIELDS = ("start", "end", "value_start", "value_end")
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": "string",
            **dict.fromkeys(_OFFSET_FIELDS, "int64"),
            "fingerprint": "binary",
            "looks_random": "bool",
        }
    )
)
_BYTES_PER_SECRET = 240


@dataclass(frozen=True)
class SecretPolicy:
    """Detection patterns and classification thresholds for secrets.

    Attributes:
        patterns: Regular expressions with one capture group each, in syntax supported by both Python and RE2.
        example_owners, example_repositories: Minimum counts, both required, to classify a value as a copied example.
        random_bits: Minimum entropy, in bits per character, for a value to be considered random.
    """

    patterns: Mapping[str, str] = field(default_factory=lambda: PATTERNS)
    example_owners: int = 3
    example_repositories: int = 5
    random_bits: float = 2.75

    def candidates(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches, ordered by start and kind. A linear-time prefilter skips texts with no match."""
        combined_pattern = "|".join(
            f"(?:{pattern})" for pattern in self.patterns.values()
        )
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, combined_pattern), texts, ""
        ).to_pylist()
        matches = [
            sorted(self._matches(text), key=lambda match: match[1]) if text else []
            for text in prefiltered
        ]
        return pa.array(matches, _CANDIDATES_TYPE)

    def verdict(self) -> Column:
        """Return an expression that classifies a row by ``n_owners``, ``n_repositories`` and ``looks_random``."""
        n_owners = F.col("n_owners")
        n_repositories = F.col("n_repositories")
        return (
            F.when(
                (n_owners >= self.example_owners)
                & (n_repositories >= self.example_repositories),
                EXAMPLE,
            )
            .when(~F.col("looks_random"), WEAK)
            .when(n_owners > 1, SHARED)
            .otherwise(LIVE)
        )

    def _matches(self, text: str) -> Iterator[tuple]:
        for kind, pattern in self.patterns.items():
            for match in re.finditer(pattern, text, re.ASCII):
                if value := match[1]:
                    looks_random = _shannon_entropy(
                        value
                    ) >= self.random_bits and not PLACEHOLDER.search(value)
                    yield kind, *match.span(), *match.span(1), hashlib.sha256(
                        value.encode()
                    ).digest(), looks_random


def scan_secrets(
    docs: DataFrame,
    repository: str = "source",
    owner: str | None = None,
    policy: SecretPolicy = SecretPolicy(),
) -> DataFrame:
    """Add a ``secrets`` column with the leftmost non-overlapping matches of each kind, ordered by start and kind.

    Each match has its ``kind``, its ``start`` and ``end`` in code points, the ``value_start`` and ``value_end`` of the
    secret value, and the ``n_repositories`` and ``n_owners`` that have the same value anywhere in ``docs``. The
    ``verdict`` is ``example`` if the value is widely copied. Otherwise it is ``weak`` if the value does not look
    random, ``shared`` if it has several owners, and ``live`` if not.

    ``repository`` and ``owner`` are column names. The owner defaults to the repository name up to the first ``/``.
    Null owners and repositories are not counted, and duplicate rows count once. A null or empty text has no secrets.
    """
    owner_col = (
        F.col(owner)
        if owner
        else F.substring_index(F.col(repository).cast("string"), "/", 1)
    )
    scanned = docs.select(
        sanitize_text().alias("text"),
        F.col(repository).alias("repository"),
        owner_col.alias("owner"),
        apply_arrow_kernel(
            policy.candidates,
            from_arrow_type(_CANDIDATES_TYPE).simpleString(),
            sanitize_text(),
        ).alias("candidates"),
    )
    matched_docs = (
        scanned.where(F.size("candidates") > 0)
        .withColumn("digest", text_digest(F.col("text")))
        .drop("text")
    )
    matches = matched_docs.select(
        "*", F.posexplode("candidates").alias("number", "match")
    )
    matches = materialize(
        matches.select("digest", "repository", "owner", "number", "match.*")
    )

    occurrences = matches.select("fingerprint", "owner", "repository").distinct()
    counts_by_owner = occurrences.groupBy("fingerprint", "owner").agg(
        F.count("repository").alias("n_repositories")
    )
    ownership_counts = counts_by_owner.groupBy("fingerprint").agg(
        F.sum("n_repositories").alias("n_repositories"),
        F.count("owner").alias("n_owners"),
    )

    distinct_matches = materialize(matches.drop("repository", "owner").distinct())
    classified = lookup_join(
        distinct_matches, ownership_counts, ["fingerprint"]
    ).withColumn("verdict", policy.verdict())
    secret = F.struct(
        "kind", *_OFFSET_FIELDS, "n_repositories", "n_owners", "verdict"
    ).alias("secret")
    secrets_by_text = classified.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("number", secret))).alias("found")
    )
    packed = pack_rows(docs, digest=text_digest(sanitize_text()))
    packed = size_aware_lookup_join(
        packed,
        secrets_by_text,
        ["digest"],
        distinct_matches.count() * _BYTES_PER_SECRET,
    )
    return unpack_rows(packed, secrets=F.coalesce(F.col("found")["secret"], F.array()))


def redact(
    scanned: DataFrame,
    exempt_verdicts: Sequence[str] = (EXAMPLE,),
    replacement: str = REDACTION,
) -> DataFrame:
    """Redact secrets in the output of :func:`scan_secrets`, adding ``removed_spans`` and ``kept_text``.

    Each value whose verdict is not exempt is replaced with ``replacement``. Overlapping values share one replacement.
    """
    secrets = F.filter(
        "secrets", lambda secret: ~secret["verdict"].isin(*exempt_verdicts)
    )
    value_spans = F.transform(
        secrets, lambda secret: span(secret["value_start"], secret["value_end"])
    )
    with_spans = scanned.withColumn("removed_spans", merge_spans(value_spans))
    return with_spans.withColumn(
        "kept_text", replace_spans(sanitize_text(), F.col("removed_spans"), replacement)
    )


def _shannon_entropy(value: str) -> float:
    """Return the Shannon entropy of the value's character frequencies, in bits per character."""
    return -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
