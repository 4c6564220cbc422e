"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path
from uuid import uuid4

import pytest

from maisonry.catalog import QUERIES
from maisonry.session import build_session, changed_settings
from maisonry.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "3g",
        # The suite runs thousands of tiny jobs, so fast JIT compilation matters more than optimized code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path of the sample with the most nulls and duplicates, or else the standard one of the same size."""
    return str(data_dir / "odd" if (data_dir / "odd").is_dir() else data_dir / "sf0.01")


@pytest.fixture(scope="session", autouse=True)
def sample_runs(request, spark):
    """Submit the queries that the selected tests need. They run concurrently, as tiny jobs leave most cores idle."""
    query_names = (
        item.callspec.params["result"]
        for item in request.session.items
        if "result" in item.fixturenames
    )

    def run_query(name: str, folder: str):
        return QUERIES[name](spark.newSession(), folder).toArrow()

    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        name: pool.submit(run_query, name, request.getfixturevalue("sample"))
        for name in dict.fromkeys(query_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, sample_runs):
    """Return the sample result of the query named by ``parametrize_sample_queries``, as an Arrow table."""
    return sample_runs[request.param].result()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def scratch_files(settings, tmp_path):
    """Set up an isolated scratch directory for one test and return a function that lists its files."""
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path / "scratch")})
    return lambda: sorted(
        path for path in (tmp_path / "scratch").rglob("*") if path.is_file()
    )


@pytest.fixture
def rows_read(spark):
    """Return a helper that runs a function and counts the rows its Spark jobs read from files."""
    sc = spark.sparkContext
    jvm_sc = spark.sparkContext._jsc.sc()

    def count_input_rows(action) -> int:
        sc.addJobTag(tag := uuid4().hex)
        try:
            action()
        finally:
            sc.removeJobTag(tag)
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
        )
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    return count_input_rows
