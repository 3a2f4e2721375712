"""Predefined queries that apply the operators to the tables in a directory and return one row per document.

Large outputs are summarised as counts and digests, so two runs can be compared without transferring the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions.expressions import named_columns
from dockline.llm import (
    bpe,
    decontamination,
    pii,
    quality,
    secret_scan,
    simhash,
    spans,
    token_files,
    toxicity,
)
from dockline.llm.documents import configure_small_batches
from dockline.llm.expressions import sha256
from dockline.llm.pii_examples import generate_synthetic_examples
from dockline.llm.pii_formats import STRICT_FORMATS
from dockline.llm.tokenizer import load_vocabulary
from dockline.session import create_scratch_folder
from dockline.sources.tables import table_path

# Hold out 20% of the documents from training to evaluate the classifier.
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``documents``, ``benchmark``, ``labels`` or ``conversations`` in small batches."""
    configure_small_batches(spark)
    return spark.read.parquet(table_path(spark, data_dir, table))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    return toxicity.fit_toxicity(_read_documents(spark, data_dir), labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a count and digest of the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    report = decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    )
    item_columns = named_columns(
        n_items="bigint(size(item_ids))",
        items_sha256=sha256("array_join(item_ids, ',')"),
    )
    return report.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, access keys and other random-looking strings in each document."""
    return _span_report(
        secret_scan.find_secrets(_read_documents(spark, data_dir)),
        "known",
        secret_scan.KNOWN_FORMATS,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of email addresses, IP addresses, card numbers and phone numbers in each document."""
    findings = pii.find_pii(
        _read_documents(spark, data_dir),
        pii.fit_pii(generate_synthetic_examples(spark)),
    )
    return _span_report(findings, "strict", STRICT_FORMATS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main metrics, its quality score and whether it passes the quality filter."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scores = quality.score_quality(_read_documents(spark, data_dir))
    return scores.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    scores = toxicity.score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", *named_columns(held_out=IS_HELD_OUT), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded text."""
    encoded = bpe.encode_documents(
        _read_documents(spark, data_dir), load_vocabulary(spark), and_decode=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        *named_columns(ids_sha256=sha256("ids"), decoded_sha256=sha256("text")),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files with end id 0, then read back each document's offset, length and checksum."""
    output_dir = create_scratch_folder(spark)
    token_files.write_token_files(
        _read_documents(spark, data_dir), output_dir, load_vocabulary(spark), end_id=0
    )
    written = token_files.read_token_files(spark, output_dir)
    return written.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _span_report(
    findings: DataFrame, base_column: str, formats: Sequence[spans.Pattern]
) -> DataFrame:
    counts = {
        f"n_{fmt.kind}": f"bigint(size(filter({base_column}, one -> one.kind = '{fmt.kind}')))"
        for fmt in formats
    }
    return findings.select(
        "doc_id",
        *named_columns(
            **counts,
            base_sha256=sha256(spans.format_spans(base_column)),
            spans=spans.format_spans("spans"),
        ),
    )
