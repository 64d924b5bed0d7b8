"""Load the files archived in a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.archive import land_archived_files
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Warehouse
