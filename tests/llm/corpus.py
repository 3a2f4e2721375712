"""Small test corpora. All text in this module is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sto", "vä", "the", "in", "er", "qua", "zi")
# Names that the operators use internally for columns and lambda variables.
CONFLICTING_COLUMN_NAMES = (
    "candidate",
    "component_id",
    "count",
    "document",
    "fingerprint",
    "found",
    "hit",
    "hit_words",
    "ids",
    "key",
    "n_words",
    "one",
    "part",
    "position",
    "score",
    "spans",
    "start",
    "step",
    "text_hash",
    "toxic",
    "words",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0])
    return "".join(parts).rstrip(" ,.\n") + "."


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, generate_text(1, 60)),
    (4, generate_text(1, 60)),
    (4, generate_text(2, 60)),
    (None, generate_text(3, 60)),
    (None, None),
    (-5, "﻿ÉCOLE école İ ΣΑΣ\x00\x1f\xa0  😀😀 漢字 <|endoftext|> it's  \n\n x"),
    (2**62, generate_text(4, 70_000)),
    (6, "a" * 100_000),
    (7, "7" * 100_000),
]


def build_documents(spark, rows) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``. Plain strings use their 0-based index as ``doc_id``."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add pass-through columns with conflicting names, which an operator must neither read nor drop."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    ).repartition(3)


def read_sample_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether evaluating ``df`` starts Python workers."""
    return bool(re.search("EvalPython|InPandas|InArrow", get_physical_plan(df)))
