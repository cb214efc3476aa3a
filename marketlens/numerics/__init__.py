"""Small NumPy routines that tasks apply to summaries or bounded blocks of rows.

They are pickled by value, so executors need NumPy but no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
