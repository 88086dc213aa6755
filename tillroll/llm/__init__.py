"""Text corpus preprocessing for LLM training: filtering, deduplication and sequence packing.

Operators expect fixed column names, such as ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, they preserve all input rows and columns. An output column overwrites an input column of
the same name; no other column name collisions can occur.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship Python worker code with each task, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
