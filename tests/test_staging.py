"""Tests that staging cleans up intermediate results promptly and never deletes other data."""

import pytest

from tests.support import collect_sorted_rows
from tillroll.session import stage, stage_result
from tillroll.sources.folders import Folder


def test_stage_result_cleans_up_only_its_own_intermediates(spark, staged_folders):
    input_df = stage(spark.range(3))
    folders_before = staged_folders()
    result_df = stage_result(
        lambda: stage_result(lambda: stage(input_df)).filter("id > 0")
    )
    folders_after = staged_folders()
    assert folders_before < folders_after and len(folders_after - folders_before) == 1
    assert (collect_sorted_rows(result_df), input_df.count()) == ([(1,), (2,)], 3)


def test_stage_result_cleans_up_intermediates_on_failure(spark, staged_folders):
    folders_before = staged_folders()
    with pytest.raises(ZeroDivisionError):
        stage_result(lambda: stage(spark.range(3)).limit(1 // 0))
    assert staged_folders() == folders_before


def test_discard_rejects_externally_created_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()
    assert tmp_path.exists()
