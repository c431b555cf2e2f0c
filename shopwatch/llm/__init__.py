"""Operators that turn a text corpus into training data for language models.

Document operators read the ``doc_id`` and ``text`` columns. Null text is treated as empty. When an
operator returns its input rows, other columns pass through unchanged, except that an output column
replaces an input column of the same name. Each document must fit in the memory of a single task.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
