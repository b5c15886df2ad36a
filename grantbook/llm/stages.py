"""Run corpus pipeline stages sequentially, checkpointing each so that an interrupted run can be resumed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from grantbook.files import Folder
from grantbook.llm.frames import materialize
from grantbook.llm.queries import read_documents
from grantbook.scratch import scratch_path, scratch_scope

log = logging.getLogger(__name__)

# Takes the session, the previous stage's output documents, and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# The first line holds the id of the successful attempt, and the second identifies that attempt's input.
_SUCCESS_MARKER = "finished.txt"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply the named ``stages`` to the documents in ``data_dir``, checkpointing each output as Parquet.

    With a ``work_dir``, checkpoints outlive the application and later calls skip completed stages. Output from
    failed attempts is ignored but not deleted. A checkpoint built from a different data directory or upstream
    stage raises ``ValueError``. In-place changes to the documents are not detected and require a new
    ``work_dir``. Each stage's intermediate tables are cleaned up as soon as it ends.
    """
    work_dir = work_dir or scratch_path(spark)
    docs = read_documents(spark, data_dir)
    input_id = Folder(spark, data_dir).uri
    for name, stage in stages:
        stage_dir = Folder(spark, f"{work_dir}/{name}")
        if not stage_dir.children(_SUCCESS_MARKER):
            attempt_id = uuid4().hex
            with scratch_scope():
                materialize(
                    stage(spark, docs, data_dir), f"{stage_dir.uri}/{attempt_id}"
                )
            stage_dir.publish_text(_SUCCESS_MARKER, f"{attempt_id}\n{input_id}\n")
        attempt_id, recorded_input_id = stage_dir.read_text(
            _SUCCESS_MARKER
        ).splitlines()
        if recorded_input_id != input_id:
            raise ValueError(
                f"{stage_dir.uri} was made from other input; choose a new work folder"
            )
        log.info("the result of %s is in %s/%s", name, stage_dir.uri, attempt_id)
        docs = spark.read.parquet(f"{stage_dir.uri}/{attempt_id}")
        input_id = attempt_id
    return docs
