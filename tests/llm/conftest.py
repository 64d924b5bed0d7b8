import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import ARROW_SCHEMAS, DOCUMENTS_SCHEMA, awkward_corpus
from tillhouse.operators.frames import create_literal_df


def _write_corpus(output_dir, tables):
    for name, schema in ARROW_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_corpus_dir(tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("awkward_corpus"), awkward_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["sample_dir", "awkward_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory whose default schema is ``doc_id``, ``text`` and ``source``."""
    return lambda rows, schema=DOCUMENTS_SCHEMA: create_literal_df(
        spark, rows, schema
    ).coalesce(2)
