"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise, null text is treated as empty, empty input produces empty output, and other
columns are ignored regardless of their names.

Task code is pickled by value, so this library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
