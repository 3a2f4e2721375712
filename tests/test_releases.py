"""Tests that publishing a release is atomic and preserves previous releases."""

from __future__ import annotations

import shutil

import pytest

from dockline.errors import ConcurrentPublishError, MissingInputError
from dockline.sources.releases import current_release
from tests.builders import to_sorted_tuples


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out put 100%")


def rows(spark, ids, label):
    return spark.range(ids.start, ids.stop, numPartitions=1).selectExpr(
        "id", f"'{label}' AS label"
    )


def publish(spark, folder, ids, label):
    draft = current_release(spark, folder).draft()
    draft.write("things", rows(spark, ids, label))
    return draft.publish()


def test_draft_is_not_visible_until_published(spark, folder):
    first_release = publish(spark, folder, range(1), "old")
    draft = first_release.draft()
    draft.write("things", rows(spark, range(1), "new"))
    assert to_sorted_tuples(current_release(spark, folder).read("things")) == [
        (0, "old")
    ]
    draft.publish(made_from="test")
    latest_release = current_release(spark, folder)
    assert (
        latest_release.number,
        latest_release.notes,
        to_sorted_tuples(latest_release.read("things")),
    ) == (2, {"made_from": "test"}, [(0, "new")])
    assert to_sorted_tuples(first_release.read("things")) == [(0, "old")]


def test_reading_unpublished_table_raises_with_table_name(spark, folder):
    with pytest.raises(MissingInputError, match="things"):
        current_release(spark, folder).read("things")


def test_concurrent_publish_rejects_stale_draft(spark, folder):
    stale_draft = current_release(spark, folder).draft()
    current_release(spark, folder).draft().publish(run="faster")
    with pytest.raises(ConcurrentPublishError):
        stale_draft.publish(run="slower")
    assert current_release(spark, folder).notes == {"run": "faster"}


def test_current_release_finds_latest_version(spark, folder):
    for release_number in range(1, 21):
        assert current_release(spark, folder).draft().publish().number == release_number


def test_upsert_rewrites_only_files_with_updated_rows(spark, folder):
    draft = current_release(spark, folder).draft()
    unaffected_files = draft.append(
        "things", rows(spark, range(0, 2), "a")
    ).inputFiles()
    affected_files = draft.append("things", rows(spark, range(2, 4), "b")).inputFiles()
    draft.upsert("things", rows(spark, range(3, 5), "c"), ["id"])
    draft.publish()
    merged_df = current_release(spark, folder).read("things")
    assert to_sorted_tuples(merged_df) == [
        (0, "a"),
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "c"),
    ]
    assert set(unaffected_files) <= set(merged_df.inputFiles())
    assert not set(affected_files) & set(merged_df.inputFiles())


def test_compaction_preserves_all_rows(spark, folder):
    draft = current_release(spark, folder).draft()
    for label in "aab":
        draft.append("things", rows(spark, range(1), label))
    draft.compact("things")
    assert len(draft.read("things").inputFiles()) == 1
    assert to_sorted_tuples(draft.read("things")) == [(0, "a"), (0, "a"), (0, "b")]


def test_large_part_is_compacted_once_smaller_parts_exceed_its_size(
    spark, folder, monkeypatch
):
    def get_latest_records(df):
        return df.groupBy("id").agg({"label": "max"}).toDF("id", "label")

    monkeypatch.setattr("dockline.sources.releases.SMALL_PART_BYTES", 0)
    draft = publish(spark, folder, range(10_000), "a").draft()
    (large_part_path,) = draft.paths("things")
    draft.append("things", rows(spark, range(6_000), "b"))
    draft.compact("things", get_latest_records)
    assert large_part_path in draft.paths("things")

    draft.append("things", rows(spark, range(6_000), "c"))
    draft.compact("things")
    assert len(draft.paths("things")) == 3
    draft.compact("things", get_latest_records)
    assert len(draft.paths("things")) == 1
    assert to_sorted_tuples(draft.read("things").groupBy("label").count()) == [
        ("a", 4_000),
        ("c", 6_000),
    ]


def test_superseded_parts_exclude_current_release_and_unpublished_drafts(spark, folder):
    (old_path,) = publish(spark, folder, range(1), "old").paths("things")
    latest_release = publish(spark, folder, range(1), "new")
    latest_release.draft().write("things", rows(spark, range(1), "unfinished"))
    assert latest_release.superseded() == [old_path.removesuffix("/things")]


def test_copied_release_directory_is_self_contained(spark, folder, tmp_path):
    publish(spark, folder, range(2), "a")
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    df = current_release(spark, str(copy_dir)).read("things")
    assert df.count() == 2
    assert all("/copy/" in path for path in df.inputFiles())
