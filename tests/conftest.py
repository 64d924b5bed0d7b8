import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor

import pytest

from tests.support.feeds import generate_dirty_tables, write_feeds
from tests.support.sessions import local_session, query_rows
from tests.support.shop import CLEAN_SHOP_TABLES
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.files import Journal
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session", autouse=True)
def running_queries(request, tmp_path_factory):
    """Submit the selected end-to-end queries to a process pool, since the other tests leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "query_result" in item.fixturenames
    ]
    scratch_dir = tmp_path_factory.mktemp("workers")
    pool = ProcessPoolExecutor(3, multiprocessing.get_context("spawn"))

    def submit_query(name, folder):
        return (name, folder), pool.submit(
            query_rows, name, request.getfixturevalue(folder), scratch_dir
        )

    yield dict(submit_query(**case) for case in cases)
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def query_result(running_queries, name, folder):
    return running_queries[name, folder].result()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("awkward"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_feeds(spark, tmp_path_factory):
    """Return a factory that builds a FeedFolder from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: FeedFolder(
        spark, write_feeds(tmp_path_factory.mktemp("feeds"), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def shop(make_feeds):
    return make_feeds(**CLEAN_SHOP_TABLES)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that simulates a crash by failing a table's next commit after its rows are written."""

    def inject_commit_failure(table_name):
        original_append = Journal.append

        def fail_once(journal, record):
            if f"/{table_name}/" not in journal.folder:
                return original_append(journal, record)
            monkeypatch.setattr(Journal, "append", original_append)
            raise RuntimeError("stopped before the commit")

        monkeypatch.setattr(Journal, "append", fail_once)

    return inject_commit_failure
