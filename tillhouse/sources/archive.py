"""Restore CSV files that are archived as table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    pmod,
    regexp_extract,
    url_decode,
    url_encode,
    xxhash64,
)

from tillhouse.functions.text import percent_decode
from tillhouse.session import shuffle_partitions
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.landing import Landing, read_landing
from tillhouse.sources.scratch import scratch_path

# Files are hashed into this many subfolders to keep directory listings fast.
_NUM_BUCKETS = 32


def restore_files(files_df: DataFrame, folder: str) -> Landing:
    """Write each ``file_text`` to a file in a new landing ``folder``, then read that folder.

    Spark chooses output file names, so each file goes in a partition folder named after its URL-encoded
    ``file_path``. This also prevents path traversal outside the landing folder.
    """
    spark = files_df.sparkSession
    bucket = pmod(xxhash64("file_path"), lit(_NUM_BUCKETS))
    bucketed_df = files_df.select(
        "file_text", bucket.alias("shelf"), url_encode("file_path").alias("file")
    )
    bucketed_df.repartition(shuffle_partitions(spark), "file").write.partitionBy(
        "shelf", "file"
    ).text(folder)
    return read_landing(spark, folder, "*.txt", _archived_path)


def archived_files(feeds: FeedFolder) -> DataFrame:
    return feeds.read("feed_files", "file_path string, file_text string")


def land_archived_files(feeds: FeedFolder) -> Landing:
    """Restore the ``feed_files`` table to a temporary landing folder."""
    return restore_files(archived_files(feeds), scratch_path(feeds.spark, "landing"))


def _archived_path(landed_path: Column) -> Column:
    return url_decode(percent_decode(regexp_extract(landed_path, "/file=([^/]*)/", 1)))
