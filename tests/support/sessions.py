"""Per-process SparkSession setup for tests."""

from functools import cache

from tests.support.compare import rows
from tillhouse.registry import named_queries
from tillhouse.session import build_session

JAVA_OPTIONS = (
    # Tests run many query plans on tiny datasets, so the C2 JIT compiler costs more time than it saves.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    # Without its native library, Hadoop spawns a process for every file, including _SUCCESS markers.
    "-Djdk.lang.Process.launchMechanism=VFORK",
)


@cache
def local_session(scratch_dir):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": f"{scratch_dir}/catalog",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.buffer.pageSize": "1m",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.sparkContext.setCheckpointDir(f"{scratch_dir}/checkpoints")
    return spark


def query_rows(name, feed_dir, scratch_dir):
    """Run a named query in a worker process and return its rows."""
    try:
        return rows(named_queries()[name](local_session(scratch_dir), feed_dir))
    except Exception as error:
        # Spark exceptions reference JVM objects, so they cannot be pickled and sent to the parent process.
        raise RuntimeError(f"{name} failed: {error}") from error
