"""Operators that prepare training data for language models. Nothing else imports this package.

Document operators require the columns ``doc_id`` and ``text``. Reporting functions read only those
two, while filtering and cleaning functions preserve the input columns. In both cases, additional
columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
