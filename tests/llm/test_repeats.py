from pyspark.sql.functions import col, spark_partition_id

from tests.support.compare import assert_same_rows, column, rows
from tillhouse.llm import repeats
from tillhouse.llm.repeats import repeat_rows


def test_copy_indices_are_contiguous_across_blocks(frame, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_ROWS", 3)
    counts = [None, -1, 0, 1, 3, 4, 6, 7]
    repeated_df = repeat_rows(
        frame([(count,) for count in counts], "count long"), col("count"), "number"
    )
    assert_same_rows(
        rows(repeated_df),
        [(count, copy_index) for count in counts for copy_index in range(count or 0)],
    )


def test_large_repeat_count_is_distributed_across_partitions(frame, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_ROWS", 10)
    repeated_df = repeat_rows(frame([(2000,)], "copies long"), col("copies"), "number")
    partition_sizes = column(repeated_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 500
