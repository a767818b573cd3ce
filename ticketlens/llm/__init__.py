"""Operators that turn a large text corpus into training data for language models.

Each operator takes and returns DataFrames; ``jobs`` applies them to a directory of tables. Nothing
else in ticketlens depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need ticketlens installed. Task code must import
# helpers by name, since referencing a module would also serialise everything that module imports.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
