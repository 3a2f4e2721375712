"""Tests for per-document token counts in separator-delimited files against a sequential scan."""

from __future__ import annotations

import numpy as np
import pytest

from dockline.llm.token_counts import count_tokens, list_flat_token_files
from tests.llm.corpus import with_conflicting_columns

END_TOKEN_ID = 9


def brute_force_token_counts(ids_by_file):
    documents = []
    for name, ids in sorted(ids_by_file.items()):
        start = 0
        for position, token in enumerate(ids):
            if token == END_TOKEN_ID:
                documents.append((name, start, position - start, True))
                start = position + 1
        if start < len(ids):
            documents.append((name, start, len(ids) - start, False))
    return [(index, *document) for index, document in enumerate(documents)]


def collect_token_counts(counts_df):
    return sorted(
        (index, path.rpartition("/")[2], *rest)
        for index, path, *rest in counts_df.collect()
    )


@pytest.mark.parametrize(
    ("id_bytes", "block_ids"), [(2, 1), (2, 4), (4, 7), (2, 10_000)]
)
def test_counts_tokens_across_block_boundaries(
    harsh_spark, tmp_path, id_bytes, block_ids
):
    ids_by_file = {
        "a random one": np.random.default_rng(1).integers(0, 10, 300).tolist(),
        "empty": [],
        "empty_documents": [
            END_TOKEN_ID,
            END_TOKEN_ID,
            END_TOKEN_ID,
            END_TOKEN_ID,
            1,
            END_TOKEN_ID,
        ],
        "ends_with_block": [1, 2, 3, END_TOKEN_ID],
        "long": [1] * 200 + [END_TOKEN_ID] + [2] * 99,
        "separator_bytes_in_other_ids": [
            END_TOKEN_ID << 8,
            0,
            0x100 + END_TOKEN_ID,
            END_TOKEN_ID,
        ],
        "unterminated": [1, 2, 3, 4],
    }
    for name, ids in ids_by_file.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    counts_df = count_tokens(
        list_flat_token_files(harsh_spark, str(tmp_path)),
        END_TOKEN_ID,
        id_bytes,
        block_ids,
    )
    assert collect_token_counts(counts_df) == brute_force_token_counts(ids_by_file)


def test_handles_edge_case_file_listings(spark, tmp_path):
    path = tmp_path / "ids"
    np.array([1, END_TOKEN_ID], "<u2").tofile(path)
    rows = [(str(path), 4), (str(path), 4), (None, 4), ("nowhere", None)]
    files_df = with_conflicting_columns(
        spark.createDataFrame(rows, "path string, length long")
    )
    assert collect_token_counts(count_tokens(files_df, END_TOKEN_ID)) == [
        (0, "ids", 0, 1, True)
    ]
    assert count_tokens(files_df.limit(0), END_TOKEN_ID).count() == 0


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "ragged").write_bytes(b"abc")
    with pytest.raises(ValueError, match="ragged"):
        count_tokens(list_flat_token_files(spark, str(tmp_path)), END_TOKEN_ID)
