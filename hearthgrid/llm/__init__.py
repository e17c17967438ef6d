"""Operators and jobs that prepare text corpora for training language
models: quality scoring and rules, near and exact duplicate removal, main
text extraction, secret scans, web archives, exact vector search, mixing
and packing.

Python functions that run in tasks travel with the job by value, so
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
