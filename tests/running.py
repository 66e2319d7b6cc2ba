"""Test helpers for running jobs concurrently, recording stage metrics and injecting write failures."""

import inspect
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from railcast.operators import rows
from railcast.plans.catalog import discover_jobs
from railcast.session import clone_session
from railcast.storage import table
from railcast.storage.versions import VersionStore


def run_jobs(
    spark: SparkSession,
    data_dir: str,
    job_names: Iterable[str],
    output_root: Path | None = None,
) -> dict[str, Future]:
    """Run the jobs and return a future per job, holding its result as an Arrow table or its exception.

    If ``output_root`` is set, each job that writes output gets its own subdirectory there. Small jobs spend most
    of their time waiting, so they run concurrently, each in a separate session to isolate its temporary views.
    """

    def run_job(name: str) -> pa.Table:
        job = discover_jobs()[name]
        options = (
            {"output_dir": str(output_root / name)}
            if output_root and "output_dir" in inspect.signature(job).parameters
            else {}
        )
        return job(clone_session(spark), data_dir, **options).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


class StageMetrics(NamedTuple):
    tasks: int
    rows_received: int
    rows_shuffled: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the Spark stages that ran inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().nextJobId()),
    )
    for stage_id in sorted(
        {stage_id for job in jobs if job for stage_id in job.stageIds}
    ):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            stages.append(
                StageMetrics(
                    stage.numCompleteTasks(),
                    stage.shuffleReadRecords(),
                    stage.shuffleWriteRecords(),
                )
            )


@contextmanager
def stopped_at(path: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure into the first write to ``path`` and assert that the block raises it.

    The failure occurs after the data files are written: before the commit, or after it if ``after_commit`` is set.
    """
    original_complete = VersionStore.complete

    def complete_or_fail(store: VersionStore, version: int, metadata: dict) -> None:
        if store.path != path or after_commit:
            original_complete(store, version, metadata)
        if store.path == path:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(VersionStore, "complete", complete_or_fail)
        yield
