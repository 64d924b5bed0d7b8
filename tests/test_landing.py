"""Tests for CSV ingestion using synthetic files, some intentionally malformed."""

import csv
import io
import random
import re

import pytest

from tests.support.compare import assert_same_rows, rows
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.archive import restore_files


@pytest.fixture
def land(tmp_path_factory):
    def write_files(files):
        landing_dir = tmp_path_factory.mktemp("landing") / "drop zone"
        for name, text in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_bytes(text.encode())
        return str(landing_dir)

    return write_files


def test_restore_files_preserves_paths_without_writing_outside_landing_dir(
    spark, tmp_path
):
    paths = ["../escaped.csv", "/absolute.csv", "_é +%41*/.hidden.csv"]
    archive_df = create_literal_df(
        spark, [(path, "id") for path in paths], "file_path string, file_text string"
    )
    assert_same_rows(
        rows(restore_files(archive_df, str(tmp_path / "landing")).headers, "file_path"),
        zip(paths),
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["landing"]
