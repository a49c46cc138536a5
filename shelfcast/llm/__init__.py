"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text` columns. Words are delimited by ASCII
whitespace. Offsets are zero-based, end-exclusive and measured in code points.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
