"""Python code that runs inside Spark tasks to execute and parse user-defined row scripts.

These modules are pickled by value with each task, so executors don't need the library installed. They may
import constants from the rest of the library, but not functions or classes.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
