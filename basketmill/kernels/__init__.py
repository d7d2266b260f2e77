"""Vectorised helpers that run inside Spark tasks on Arrow batches.

A kernel processes only one task's rows, in chunks of bounded size. Spark partitions the input,
then shuffles and sums the kernel output. Kernels import only NumPy and Arrow and are pickled by
value with the task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
