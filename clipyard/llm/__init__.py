"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. ``jobs`` applies each operator to a directory of
tables. See this package's ``README.md`` for an overview.

Unless documented otherwise, an operator returns every input row with its result columns added.
Result columns overwrite input columns of the same name; all other columns pass through, regardless
of name. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
