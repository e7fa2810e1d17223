"""Text corpus preprocessing for LLM training. Not imported by the rest of the library.

Operators select only the columns they need, so extra input columns never cause name collisions.
Document and page operators handle null and duplicate ids as in ``corpus.deduplicate_by_key``.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
