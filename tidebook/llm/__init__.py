"""Text preprocessing for language model training: extraction, scoring, deduplication and mixing.

Operators take documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* Null text is treated as an empty string, and text is never truncated.
* A document is identified by ``(doc_id, text)``. Duplicate rows get the same result,
  and rows that share only the ID are separate documents.
* Where order matters, a null ``doc_id`` sorts last.
* Other columns are never read. An input column with the same name as an output column is overwritten.
* Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

from tidebook import validation

# Pickle this code by value, so executors need NumPy, pandas and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(validation)
