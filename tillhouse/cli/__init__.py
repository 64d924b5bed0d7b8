"""The ``tillhouse`` CLI. Exits with 0 if the job succeeds and with 1 if a step or a check fails."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.cli import graph, reports
from tillhouse.session import build_session
