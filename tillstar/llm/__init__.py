"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise:

* all input rows and columns are preserved, and added columns replace input columns with the same
  names; empty input produces an empty result;
* null text is treated as an empty string, and a null ``doc_id`` sorts first;
* invalid UTF-8 is read as U+FFFD, except that exact duplicate and repeat detection compare raw
  bytes;
* texts are never truncated, so memory use is proportional to the longest text.

``queries`` applies the operators to a directory of tables. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
