"""Tests for atomic snapshot publishing and intermediate scratch tables."""

from __future__ import annotations

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from hiremart import expired_paths, open_snapshot, release_scratch
from hiremart.sources.scratch import brief_scratch, materialize, shared_folder
from hiremart.sources.snapshots import Draft, publish_table, list_versions
from tests.comparison import rows_of


def get_input_files(df) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_draft_is_invisible_until_committed(spark, tmp_path):
    draft = Draft(spark, str(tmp_path))
    draft.write_all({"first": spark.range(1), "second": spark.range(2)})
    assert open_snapshot(spark, str(tmp_path)) is None
    draft.commit()
    assert set(open_snapshot(spark, str(tmp_path)).tables) == {"first", "second"}


def test_earlier_versions_stay_readable(spark, tmp_path):
    v1_df = publish_table("numbers", spark.range(1), str(tmp_path))
    publish_table("numbers", spark.range(5, 6), str(tmp_path))
    assert list_versions(spark, str(tmp_path)) == [1, 2]
    assert rows_of(open_snapshot(spark, str(tmp_path)).read("numbers")) == [(5,)]
    assert rows_of(open_snapshot(spark, str(tmp_path), 1).read("numbers")) == rows_of(
        v1_df
    )


def test_only_first_concurrent_commit_succeeds(spark, tmp_path):
    first_draft = Draft(spark, str(tmp_path))
    second_draft = Draft(spark, str(tmp_path))
    first_draft.notes["writer"] = "winner"
    first_draft.commit()
    with pytest.raises(FileExistsError):
        second_draft.commit()
    assert open_snapshot(spark, str(tmp_path)).notes == {"writer": "winner"}


def test_append_reuses_existing_files(spark, tmp_path):
    v1_df = publish_table("numbers", spark.range(1), str(tmp_path))
    draft = Draft.continuing(spark, str(tmp_path))
    draft.append("numbers", spark.range(1, 2))
    v2_df = draft.commit().read("numbers")
    assert rows_of(v2_df) == [(0,), (1,)]
    assert get_input_files(v1_df) < get_input_files(v2_df)


def test_replace_rewrites_only_affected_parts(spark, tmp_path):
    for start in (0, 2, 4):
        draft = Draft.continuing(spark, str(tmp_path))
        draft.append("numbers", spark.range(start, start + 2).coalesce(1))
        draft.commit()
    draft = Draft.continuing(spark, str(tmp_path))
    first_part, _, last_part = draft.tables["numbers"].parts
    draft.replace("numbers", spark.range(3, 4), spark.range(9, 10))
    snapshot = draft.commit()
    assert rows_of(snapshot.read("numbers")) == [(0,), (1,), (2,), (4,), (5,), (9,)]
    assert snapshot.tables["numbers"].parts[:-1] == (first_part, last_part)


def test_expired_paths_exclude_retained_versions_and_pending_drafts(spark, tmp_path):
    def create_draft(*table_names: str) -> Draft:
        draft = Draft.continuing(spark, str(tmp_path))
        draft.write_all(dict.fromkeys(table_names, spark.range(1)))
        return draft

    abandoned = create_draft("changing")
    first = create_draft("changing", "lasting")
    spark.range(1).write.parquet(first.attach("model"))
    first.commit()
    create_draft("changing").commit()
    create_draft("changing")

    assert expired_paths(spark, str(tmp_path), keep=2) == [
        *abandoned.tables["changing"].parts
    ]
    manifest_path, *part_paths = expired_paths(spark, str(tmp_path))
    assert manifest_path.endswith("/00000001.json")
    assert set(part_paths) == {
        *abandoned.tables["changing"].parts,
        *first.tables["changing"].parts,
    }


def test_copied_snapshot_reads_its_own_files(spark, tmp_path):
    publish_table("numbers", spark.range(1), f"{tmp_path}/original")
    shutil.copytree(tmp_path / "original", tmp_path / "copy")
    copied_df = open_snapshot(spark, f"{tmp_path}/copy").read("numbers")
    assert all(
        path.is_relative_to(tmp_path / "copy") for path in get_input_files(copied_df)
    )


def test_release_scratch_deletes_only_scratch_files_from_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "of another job").touch()
    scratch_files = get_input_files(materialize(spark.range(3)))
    assert scratch_files and all(
        path.is_relative_to(checkpoint_dir) for path in scratch_files
    )
    release_scratch(spark)
    assert not any(path.exists() for path in scratch_files)
    assert (checkpoint_dir / "of another job").exists()


def test_brief_scratch_deletes_files_on_exit(spark):
    with brief_scratch(spark) as write:
        scratch_files = get_input_files(write(spark.range(3)))
        assert all(path.exists() for path in scratch_files)
    assert not any(path.exists() for path in scratch_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)
