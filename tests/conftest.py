from contextlib import contextmanager

import pytest

from claimsift.session import build_session
from claimsift.sources.outputs import Outputs, VersionedFolder
from tests.support import collect_rows, get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # A single JVM runs every test's tasks and retains the query history, which strains the default 1 GB heap.
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the time zone, so the tests run in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_before_saving(monkeypatch):
    """Return a context manager that fails the named table's commit after the write and expects the job to raise."""
    original_commit = VersionedFolder.commit

    @contextmanager
    def inject_commit_failure(table_name: str):
        def commit_or_fail(self, *args, **kwargs):
            if self.location.path.endswith(f"/{table_name}"):
                raise OSError("stopped by the test")
            original_commit(self, *args, **kwargs)

        with monkeypatch.context() as patcher, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patcher.setattr(VersionedFolder, "commit", commit_or_fail)
            yield

    return inject_commit_failure


@pytest.fixture
def saved(spark, output_dir):
    """Return a function that collects the current rows of a table in ``output_dir``."""
    return lambda table_name: collect_rows(
        Outputs(spark, output_dir).table(table_name).read()
    )
