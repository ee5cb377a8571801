"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage reads the full output of the previous stage. All stages except the last preserve the input columns. The first
stage drops rows with null, empty or short text, and the second drops duplicates. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.bpe import Tokenizer
from riskframe.llm.decontamination import decontaminate
from riskframe.llm.documents import TEXT, pack_rows, unpack_rows
from riskframe.llm.jaccard import drop_near_duplicates
from riskframe.llm.quality import assess_quality
from riskframe.llm.secrets import redact, scan_secrets
from riskframe.session import build_session
from riskframe.sources.files import is_committed, list_partition_values
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import scratch_tables, stage_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return unpack_rows(assess_quality(pack_rows(docs, text=F.col(TEXT))).where("kept"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since the text around a question may leak its answer."""
    flagged_df = decontaminate(
        pack_rows(docs, text=F.col(TEXT)), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_rows(flagged_df.where(~F.col("contaminated")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied example values, and recompute ``n_chars``."""
    redacted_df = redact(
        scan_secrets(pack_rows(docs, text=F.col(TEXT), source=F.col("source")))
    )
    text = F.when(F.col(TEXT).isNotNull(), F.col("kept_text"))
    return unpack_rows(redacted_df, text=text, n_chars=F.length(text).cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with ``token_ids`` and ``n_tokens``."""
    return Tokenizer.from_rank_file().encode(docs).drop(TEXT)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", drop_contaminated_documents),
    ("secret_scan", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table. Every stage writes Parquet, but only the final output is kept."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with scratch_tables(spark) as write_temp_table:
        for _, stage in intermediate_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return stage_table(final_stage(spark, docs, sf_dir), final_name)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> dict[str, str]:
    """Run the pipeline, checkpoint each stage under ``checkpoint_dir``, and return the output paths by stage name.

    ``checkpoint_dir`` must be specific to one run and one input dataset. A rerun resumes from the first stage whose
    write was not committed. Each stage attempt writes to its own directory, so nothing is overwritten or deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    paths = {}
    is_complete = True
    for name, stage in STAGES:
        stage_dir = f"{checkpoint_dir}/{name}"
        last_attempt = max(
            list_partition_values(spark, stage_dir, "attempt"), default=0
        )
        is_complete = is_complete and is_committed(
            spark, f"{stage_dir}/attempt={last_attempt}"
        )
        paths[name] = (
            f"{stage_dir}/attempt={last_attempt if is_complete else last_attempt + 1}"
        )
        if not is_complete:
            stage(spark, docs, sf_dir).write.parquet(paths[name])
        docs = spark.read.parquet(paths[name])
    return paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and tell how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "sources", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the tables of the stages")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for name, path in run_with_checkpoints(spark, args.sources, args.output).items():
        print(f"{name}: {spark.read.parquet(path).count()} documents in {path}")


if __name__ == "__main__":
    main()
