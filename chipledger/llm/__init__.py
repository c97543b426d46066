"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Each
operator documents its own edge cases; the following rules apply to all of them:

* Null text is treated as an empty string, and empty input produces an empty result.
* Each text is loaded in full. A task holds one batch at a time, so its memory usage scales with the
  longest text rather than the table size.
* Operators that compare documents key on id: see :func:`chipledger.llm.corpus.deduplicate_by_id`.
* Other columns never affect the result. Any that share a name with an output column are replaced.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
