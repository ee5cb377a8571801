"""Per-document reports for the text operators, read from a directory with ``documents`` and ``benchmark`` tables.

Large outputs, such as texts, token ids and spans, are reported as SHA-256 digests so that runs are easy to compare.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.bpe import TOKEN_IDS, Tokenizer
from riskframe.llm.decontamination import decontaminate
from riskframe.llm.documents import DOC_ID, TEXT, sanitize_text
from riskframe.llm.jaccard import with_near_duplicate_groups
from riskframe.llm.language import LANG, fit_language_model
from riskframe.llm.paragraphs import remove_repeated_passages
from riskframe.llm.quality import BASE_RULES, assess_quality
from riskframe.llm.repeats import remove_repeats
from riskframe.llm.secrets import BASE_PATTERNS, EXAMPLE, LIVE, scan_secrets
from riskframe.llm.spans import covered_length
from riskframe.sources.tables import read_table

_REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_HELD_OUT_ONE_IN = 5


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(DOC_ID, TEXT, *extra_columns)


def _array_length(items: Column | str) -> Column:
    return F.size(items).cast("bigint")


def _array_digest(items: Column) -> Column:
    return F.sha2(F.array_join(items.cast("array<string>"), ","), 256)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it fails a base rule, and whether it passes all quality filters."""
    metrics = {name: F.col(name) for name in _REPORTED_MEASURES}
    base_failed = reduce(operator.or_, (rule.rejects(metrics) for rule in BASE_RULES))
    assessed = assess_quality(
        _read_documents(spark, data_dir), report=_REPORTED_MEASURES
    )
    return assessed.select(DOC_ID, *metrics, base_failed.alias("base_failed"), "kept")


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    return (
        Tokenizer.from_rank_file(rank_file)
        .round_trip(_read_documents(spark, data_dir))
        .select(
            DOC_ID,
            "n_tokens",
            _array_digest(F.col(TOKEN_IDS)).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which benchmark items they match."""
    return decontaminate(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        DOC_ID,
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        _array_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shingle count and the smallest id in its near-duplicate group."""
    return with_near_duplicate_groups(_read_documents(spark, data_dir)).select(
        DOC_ID, "n_shingles", "component_id"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts per base kind and for the live and example verdicts."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(_read_documents(spark, data_dir, "source")).select(
        DOC_ID,
        *(
            _array_length(filter_secrets("kind", kind)).alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_secrets("kind", *BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            _array_length(filter_secrets("verdict", verdict)).alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ),
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document exactly duplicate earlier text, with a digest of the remaining bytes."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        DOC_ID,
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        covered_length(F.col("removed_spans")).alias("n_removed"),
        _array_length("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and language switch count. Training excludes the 20% ``held_out``."""
    held_out = F.crc32(F.col(DOC_ID).cast("string")) % _HELD_OUT_ONE_IN == 0
    docs = _read_documents(spark, data_dir, LANG).withColumn("held_out", held_out)
    n_switches = F.greatest(_array_length("lang_spans") - 1, F.lit(0)).alias(
        "n_switches"
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return model.identify(docs).select(
        DOC_ID, "held_out", "lang_pred", "score", n_switches
    )


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many characters of each document are in near-duplicate passages, with a digest of the remainder."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        DOC_ID,
        F.length(sanitize_text()).cast("bigint").alias("n_chars"),
        covered_length(F.col("removed_spans")).alias("n_removed"),
        _array_length("removed_spans").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
