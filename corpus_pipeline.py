"""Pipeline that turns raw documents into token ids for model training.

Each stage takes the previous stage's output and the directory containing the other input tables. All stages except
the last preserve the input schema. Filter stages leave retained rows unchanged, including those with null text or
null ids, and empty input produces empty output. See the operator docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm import bpe, decontamination, pii, simhash, toxicity
from dockline.llm.pii_examples import generate_synthetic_examples
from dockline.llm.queries import read_corpus_table, toxicity_model
from dockline.llm.tokenizer import load_vocabulary
from dockline.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return toxicity.remove_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Null and wordless texts form one cluster."""
    return simhash.remove_near_duplicates(
        docs, simhash.SimilarityConfig(shingle_words=4, max_distance=4)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by n-grams from the benchmark table."""
    return decontamination.remove_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder and recompute ``n_chars`` if the column exists."""
    redacted = pii.redact_pii(docs, pii.fit_pii(generate_synthetic_examples(spark)))
    if "n_chars" not in docs.columns:
        return redacted
    length = F.coalesce(
        F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"
    )
    return redacted.withColumn("n_chars", length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode into ``doc_id``, ``n_tokens``, packed ``ids`` and decoded ``text``. Null text is treated as empty."""
    return bpe.encode_documents(docs, load_vocabulary(spark), and_decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
