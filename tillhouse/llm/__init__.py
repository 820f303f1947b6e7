"""Text corpus preparation for language model training: filtering, deduplication and packing.

Nothing else in the library imports this package. Its task code is pickled by value and shipped
with each job, so executors need NumPy, PyArrow and ``tokenizers``, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
