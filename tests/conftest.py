import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farelane.session import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    build_session,
    session_settings,
)
from tests.odd_tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "farelane-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, so compilation dominates the runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "3",
            # Results must be in UTC regardless of the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables, large enough to train and evaluate the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with ties, boundary values and invalid records."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def use_settings(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override session settings for the rest of the current test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def limit_groups(
    use_settings: Callable[[Mapping[str, str]], None],
) -> Callable[[int], None]:
    """Lower the group and broadcast row limits so that small groups exercise the skew-handling code path."""
    return lambda max_rows: use_settings(
        {MAX_GROUP_ROWS: str(max_rows), MAX_BROADCAST_ROWS: str(max_rows)}
    )


@pytest.fixture
def jobs_of(spark: SparkSession) -> Callable[[Callable[[], object]], list[int]]:
    """Run a callable and return the IDs of the Spark jobs it triggered."""

    def run(action: Callable[[], object]) -> list[int]:
        job_group_id = uuid.uuid4().hex
        sc = spark.sparkContext
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return sc.statusTracker().getJobIdsForGroup(job_group_id)

    return run


@pytest.fixture
def rows_read_by(
    spark: SparkSession, jobs_of: Callable[..., list[int]]
) -> Callable[[Callable[[], object]], int]:
    """Run a callable and return the number of input records it read from files."""

    def run(action: Callable[[], object]) -> int:
        job_ids, sc = jobs_of(action), spark.sparkContext
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in job_ids
            for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
        }
        return sum(
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    return run
