"""feedyard: declarative loading of finance CSV feeds into typed tables on Spark.

Feeds (cashed checks, payment requests, sub-ledger journal lines) are read
from landing folders, stamped with their source file and load time, renamed
and cast by a feed spec, appended to catalog tables and then archived or
deleted, with audits, ledgers and streaming ingestion around that core.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

# Executors run the package's own helpers inside pandas UDFs and mapInPandas
# tasks; shipping them by value means workers need no separate install.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
