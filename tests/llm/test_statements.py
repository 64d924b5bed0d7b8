"""Compare the corpus queries that can be expressed in SQL against their reference SQL in DuckDB."""

import duckdb
import pytest

from tests.llm.corpus import ARROW_SCHEMAS
from tests.support.compare import assert_same_rows, rows
from tillhouse import sql_specs
from tillhouse.llm import queries


@pytest.mark.parametrize(
    "query", [queries.line_dedup, queries.warc_round_trip, queries.jaccard_components]
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as db:
        for table in ARROW_SCHEMAS:
            db.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = db.execute(sql_specs.statement(query.__name__)).fetchall()
    assert_same_rows(rows(query(spark, corpus_dir)), expected)
