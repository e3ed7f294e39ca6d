"""Test that a complete export remains available if any file move fails during publishing."""

from __future__ import annotations

import shutil
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tendermart.sources.exports import Export, get_exported_paths, roll_back
from tendermart.sources.files import Folder

OLD_DATASETS = {"a/kept": 1, "a/dropped": 1, "b/kept": 1}
NEW_DATASETS = {"a/kept": 2, "b/kept": 2, "c/added": 2}
# Three moves to write, activate and remove the journal, plus one per dataset in each export.
MOVE_COUNT = 3 + len(OLD_DATASETS) + len(NEW_DATASETS)


def run_export(
    spark, root: Path, datasets: dict[str, int], failing: range = range(0)
) -> None:
    """Export one value per dataset, injecting failures at the move indices in ``failing``."""
    move_indices, original_move = count(), Folder.move

    def flaky_move(folder: Folder, name: str, new_name: str) -> None:
        if not new_name.endswith("_EXPORTED") and next(move_indices) in failing:
            raise OSError("file system lost")
        original_move(folder, name, new_name)

    with pytest.MonkeyPatch.context() as monkeypatch, Export(
        spark, str(root)
    ) as export:
        monkeypatch.setattr(Folder, "move", flaky_move)
        for name, value in datasets.items():
            export.add(
                name, lambda value=value: spark.range(value, value + 1, numPartitions=1)
            )
        export.publish()


def values(paths: dict) -> dict[str, int]:
    return {name: pq.read_table(path)["id"][0].as_py() for name, path in paths.items()}


def read_published_values(root: Path) -> dict[str, int]:
    return values(
        {f"{path.parent.name}/{path.name}": path for path in root.glob("[a-z]*/*")}
    )


@pytest.fixture
def root(spark, tmp_path) -> Path:
    run_export(spark, tmp_path, OLD_DATASETS)
    return tmp_path


@pytest.mark.parametrize("move", range(MOVE_COUNT))
def test_failed_move_rolls_back_to_previous_export(spark, root, move):
    with pytest.raises(OSError, match="file system lost"):
        run_export(spark, root, NEW_DATASETS, failing=range(move, move + 1))
    assert (
        read_published_values(root)
        == values(get_exported_paths(spark, str(root)))
        == OLD_DATASETS
    )
    assert not [*root.glob("_draft*"), *root.glob("_PUBLISHING*")]


@pytest.mark.parametrize("move", range(MOVE_COUNT))
def test_crash_leaves_previous_export_readable_and_retry_succeeds(spark, root, move):
    with pytest.raises(OSError, match="file system lost"):
        run_export(spark, root, NEW_DATASETS, failing=range(move, 99))
    assert values(get_exported_paths(spark, str(root))) == OLD_DATASETS
    root_copy = shutil.copytree(root, root.with_name(f"{root.name}-copy"))
    roll_back(spark, str(root_copy))
    assert read_published_values(root_copy) == OLD_DATASETS
    run_export(spark, root, NEW_DATASETS)
    assert (
        read_published_values(root)
        == values(get_exported_paths(spark, str(root)))
        == NEW_DATASETS
    )


def test_interrupted_recovery_can_be_retried(spark, root):
    for failing in (range(MOVE_COUNT - 1, 99), range(2, 99), range(3, 99)):
        with pytest.raises(OSError, match="file system lost"):
            run_export(spark, root, NEW_DATASETS, failing)
        assert values(get_exported_paths(spark, str(root))) == OLD_DATASETS
    roll_back(spark, str(root))
    assert read_published_values(root) == OLD_DATASETS
    run_export(spark, root, NEW_DATASETS, failing=range(MOVE_COUNT, 99))
    assert read_published_values(root) == NEW_DATASETS
