"""Preparation of language-model training text on Spark.

Each module holds one operator over DataFrames of documents or
conversations; ``jobs`` applies them to a folder of Parquet tables.
"""

import slotlake
from pyspark import cloudpickle

# Tasks carry the functions they call, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(slotlake)
