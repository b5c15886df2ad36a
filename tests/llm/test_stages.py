"""Tests for multi-stage runs: resuming after a failure and rejecting checkpoints from a different run."""

import pytest

from grantbook.files import Folder
from grantbook.llm.frames import materialize
from grantbook.llm.stages import run_stages
from tests.checks import rows
from tests.llm.corpora import DOCUMENT_SCHEMA, write_data_folder


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.where(condition)


def never_called(spark, docs, data_dir):
    pytest.fail("a finished stage was repeated")


@pytest.fixture
def data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("corpus"), enumerate("abcdef"))


def test_failed_run_resumes_after_last_completed_stage(spark, data, tmp_path):
    work_dir = str(tmp_path / "work dir")
    failing_stage = make_filter_stage("assert_true(doc_id < 4, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            [("even", make_filter_stage("doc_id % 2 = 0")), ("later", failing_stage)],
            data,
            work_dir,
        )
    for second_stage in (make_filter_stage("doc_id > 0"), never_called):
        result = run_stages(
            spark, [("even", never_called), ("later", second_stage)], data, work_dir
        )
        assert rows(result, "text") == [("c",), ("e",)]


def test_rejects_checkpoints_from_different_input(spark, data, tmp_path):
    work_dir = str(tmp_path / "work")
    stages = [("all", make_filter_stage("true"))]
    run_stages(spark, stages, data, work_dir)
    with pytest.raises(ValueError, match="other input"):
        run_stages(spark, stages, write_data_folder(tmp_path, [(1, "x")]), work_dir)
    with pytest.raises(ValueError, match="other input"):
        run_stages(
            spark,
            [("even", make_filter_stage("doc_id % 2 = 0")), *stages],
            data,
            work_dir,
        )


def test_intermediate_tables_are_cleaned_up(spark, data):
    files = []

    def materialize_docs(spark, docs, data_dir):
        materialized = materialize(docs)
        files.extend(materialized.inputFiles())
        return materialized

    assert run_stages(spark, [("storing", materialize_docs)], data).count() == 6
    assert files and not any(Folder(spark, file).exists() for file in files)


def test_empty_stage_output_preserves_schema(spark, data):
    result = run_stages(
        spark,
        [("none", make_filter_stage("false")), ("all", make_filter_stage("true"))],
        data,
    ).toArrow()
    assert len(result) == 0 and result.schema == DOCUMENT_SCHEMA
