"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators ignore any extra
columns, regardless of their names.

These modules are pickled by value with each task, so executors don't need the library installed. Code
that runs inside a task must therefore not call into the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
