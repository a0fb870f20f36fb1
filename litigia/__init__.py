"""Spark analytics of environmental lawsuits: medallion pipeline, registry enrichment and reports.

The few functions that run in Python workers (workbook decoding, operators
on texts and vectors) are shipped to executors by value, so the package does
not have to be installed on the cluster's nodes.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
