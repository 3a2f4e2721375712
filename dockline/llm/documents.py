"""Helpers for selecting document IDs and text, and for joining operator results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark strings can hold arbitrary bytes, as crawled text often does. Arrow and the tokenizer require valid UTF-8.
TEXT = "coalesce(make_valid_utf8(string(text)), '')"
# Combined with ``doc_id``, this distinguishes rows even when IDs are null or duplicated.
TEXT_HASH = f"xxhash64({TEXT})"

# Spark defaults to thousands of rows per batch, which for documents uses hundreds of megabytes per task.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def configure_small_batches(spark: SparkSession) -> None:
    """Apply any ``SMALL_BATCH_CONF`` settings not already set on the session. They do not affect results."""
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")


def document_join_condition(docs: DataFrame, findings: DataFrame) -> Column:
    """Return the condition for joining ``docs`` to ``findings`` on ``doc_id`` (null-safe) and ``text_hash``."""
    text_hash = F.xxhash64(
        F.coalesce(F.make_valid_utf8(docs["text"].cast("string")), F.lit(""))
    )
    return docs["doc_id"].eqNullSafe(findings["doc_id"]) & (
        text_hash == findings["text_hash"]
    )
