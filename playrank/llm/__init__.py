"""Preparation of training text: language, duplicates, benchmark overlap, mixing, scoring, search and chat data.

Each module holds one operator with a general interface over DataFrames, and
the job that applies it to a folder of tables. Code that runs inside tasks is
shipped with the tasks, so executors need numpy and pyarrow but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
