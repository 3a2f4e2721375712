"""Drop or update selected documents without shuffling the rest of the corpus.

A findings table quickly becomes too large to broadcast, and a plain join would then shuffle every text. A Bloom
filter of its ids has a bounded size, so that is broadcast instead. Documents that the filter rules out skip the
shuffle, and only possible matches go through the exact join. The filter affects the query plan, not the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.expressions import comma_separated, named_columns
from dockline.llm.documents import document_join_condition
from dockline.operators.joins import fits_broadcast
from dockline.session import materialize

# The size of one Spark bitmap. All bits for a given id fall in the same page.
PAGE_BITS = 2**15
# 64 MiB in total.
MAX_PAGES = 2**14
BITS_PER_KEY = 16
NUM_HASHES = 3

_BIT_POSITIONS = [
    f"pmod(xxhash64(bigint(doc_id), {salt}), {PAGE_BITS})" for salt in range(NUM_HASHES)
]


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized ``rejected`` table on ``doc_id`` and ``text_hash``."""
    return apply_with_bloom_filter(
        docs,
        rejected,
        lambda df: df.join(
            rejected, document_join_condition(df, rejected), "left_anti"
        ),
    )


def apply_with_bloom_filter(
    docs: DataFrame, findings: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of ``transform(docs)``, using a Bloom filter to bypass unaffected rows.

    ``transform`` must only affect rows whose id is in the materialized ``findings`` table. The filter is skipped
    if the findings can be broadcast. It is also skipped if they would saturate it (about 180 million rows),
    since it would rule out too few documents to justify a second scan.
    """
    if fits_broadcast(findings):
        return transform(docs)
    n_findings = findings.count()
    if n_findings * NUM_HASHES > MAX_PAGES * PAGE_BITS:
        return transform(docs)
    n_pages = min(max(math.ceil(n_findings * BITS_PER_KEY / PAGE_BITS), 1), MAX_PAGES)
    page = named_columns(page=f"pmod(xxhash64(bigint(doc_id)), {n_pages})")
    bit_positions = findings.select(
        *page,
        *named_columns(place=f"explode(array({comma_separated(_BIT_POSITIONS)}))"),
    )
    bloom = materialize(
        bit_positions.groupBy("page").agg(F.bitmap_construct_agg("place").alias("bits"))
    )
    probed = docs.select("doc_id", *page, *named_columns(document="struct(*)")).join(
        F.broadcast(bloom), "page", "left"
    )
    might_match = F.expr(f"({' AND '.join(map(_is_bit_set, _BIT_POSITIONS))}) IS TRUE")
    unmatched, candidates = (
        probed.filter(condition).select("document.*")
        for condition in (~might_match, might_match)
    )
    return unmatched.union(transform(candidates))


def _is_bit_set(place: str) -> str:
    byte = f"int(conv(hex(substring(bits, int({place} DIV 8) + 1, 1)), 16, 10))"
    return f"getbit({byte}, int({place} % 8)) = 1"
