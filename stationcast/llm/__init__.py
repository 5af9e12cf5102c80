"""Prepare text corpora for language-model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. In addition to
their own documented behaviour, they all follow these rules:

* Null text is treated as empty, and text is never truncated.
* Every input row is processed. Rows with the same `doc_id` are evaluated on their own text and tie
  in document order. A null `doc_id` sorts last.
* Empty input produces an empty result with the usual schema.
* Extra columns don't affect the result, regardless of their names. Operators that return documents
  pass them through, unless a name collides with a column that the operator adds.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
