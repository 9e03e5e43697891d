"""Training-data operators: scoring, filtering, deduplicating, mixing, packing.

Each module holds one operator that takes and returns DataFrames, and next to
it the ready-made query over a folder of Parquet tables.  Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this subpackage's functions along, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
