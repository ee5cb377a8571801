"""CLI for the text operators. Each command reads a Parquet table and writes it to a new one with the results added."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.llm.bpe import Tokenizer
from riskframe.llm.chat import RoleModel
from riskframe.llm.decontamination import WINDOW_WORDS, decontaminate
from riskframe.llm.jaccard import with_near_duplicate_groups
from riskframe.llm.language import fit_language_model
from riskframe.llm.paragraphs import MIN_PASSAGE_WORDS, remove_repeated_passages
from riskframe.llm.quality import assess_quality
from riskframe.llm.repeats import MIN_REPEAT_BYTES, remove_repeats
from riskframe.llm.secrets import redact, scan_secrets
from riskframe.llm.set_join import SIMILARITY_THRESHOLD
from riskframe.llm.url_lists import classify_captures
from riskframe.llm.words import SHINGLE_WORDS
from riskframe.session import build_session
from riskframe.sources.files import exists

_ARGUMENTS = {
    "input": {"help": "Parquet table to read"},
    "output": {"help": "Parquet table to write, which must not exist yet"},
    "--benchmark": {"required": True, "help": "Parquet table of item_id and text"},
    "--entries": {
        "required": True,
        "help": "Parquet table of list_name, pattern, action and listed_at",
    },
    "--labelled": {"required": True, "help": "Parquet table to learn from"},
    "--ranks": {
        "help": "rank file of the vocabulary; by default the multilingual one in $TOKENIZER_DIR"
    },
    "--repository": {
        "default": "source",
        "help": "column that names a document's repository",
    },
    "--owner": {
        "help": "column that names its owner; by default the repository's name up to any slash"
    },
    "--threshold": {
        "type": float,
        "default": SIMILARITY_THRESHOLD,
        "help": "least Jaccard similarity of near duplicates",
    },
    "--shingle-words": {
        "type": int,
        "default": SHINGLE_WORDS,
        "help": "words in a shingle",
    },
    "--window-words": {
        "type": int,
        "default": WINDOW_WORDS,
        "help": "words in a row that make a quotation",
    },
    "--min-words": {
        "type": int,
        "default": MIN_PASSAGE_WORDS,
        "help": "words in the shortest passage to remove",
    },
    "--min-bytes": {
        "type": int,
        "default": MIN_REPEAT_BYTES,
        "help": "bytes in the shortest string to remove",
    },
}
_SIMILARITY_ARGUMENTS = ("--threshold", "--shingle-words")


def _run_quality(docs: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Judge each text by the quality rules."""
    return assess_quality(docs)


def _run_near_duplicates(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Group exact and near copies."""
    return with_near_duplicate_groups(docs, args.threshold, args.shingle_words)


def _run_repeated_bytes(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Cut out the strings that repeat earlier text exactly."""
    return remove_repeats(docs, args.min_bytes)


def _run_repeated_passages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Cut out the passages that nearly repeat earlier ones."""
    return remove_repeated_passages(
        docs, args.min_words, args.threshold, args.shingle_words
    )


def _run_decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find and cut out quotations of a benchmark."""
    return decontaminate(
        docs, docs.sparkSession.read.parquet(args.benchmark), args.window_words
    )


def _run_secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find credentials, and add the redacted text as kept_text. The original text stays in the table."""
    return redact(scan_secrets(docs, args.repository, args.owner))


def _run_language(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tell each text's languages, as learned from a table of text and lang."""
    return fit_language_model(docs.sparkSession.read.parquet(args.labelled)).identify(
        docs
    )


def _run_urls(captures: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Judge each url by the lists as they stood at its fetched_at."""
    return classify_captures(captures, captures.sparkSession.read.parquet(args.entries))


def _run_chat(transcripts: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Parse each transcript into turns, as learned from a table of segments with their roles."""
    return RoleModel.fit(transcripts.sparkSession.read.parquet(args.labelled)).format(
        transcripts
    )


def _run_encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Turn each text into token ids."""
    return Tokenizer.from_rank_file(args.ranks).encode(docs)


def _run_decode(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Turn token_ids back into bytes."""
    return Tokenizer.from_rank_file(args.ranks).decode(rows)


_COMMANDS = {
    "quality": (_run_quality, ()),
    "near-duplicates": (_run_near_duplicates, _SIMILARITY_ARGUMENTS),
    "repeated-bytes": (_run_repeated_bytes, ("--min-bytes",)),
    "repeated-passages": (
        _run_repeated_passages,
        ("--min-words", *_SIMILARITY_ARGUMENTS),
    ),
    "decontaminate": (_run_decontaminate, ("--benchmark", "--window-words")),
    "secrets": (_run_secrets, ("--repository", "--owner")),
    "language": (_run_language, ("--labelled",)),
    "urls": (_run_urls, ("--entries",)),
    "chat": (_run_chat, ("--labelled",)),
    "encode": (_run_encode, ("--ranks",)),
    "decode": (_run_decode, ("--ranks",)),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe.llm", description="Prepare text for training language models."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in ("input", "output", *arg_names):
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command, failing fast if the output path already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    args.job(spark.read.parquet(args.input), args).write.parquet(args.output)
