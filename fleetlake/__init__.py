"""Spark jobs for database fleet data: telemetry, logs, migrations, audits, vectors and geospatial data."""

import sys

from pyspark import cloudpickle

from fleetlake.catalog import all_jobs
from fleetlake.session import build_session

__all__ = ["all_jobs", "build_session"]

# Pickle the few functions that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
