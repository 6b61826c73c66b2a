"""Text preparation for language model training: filtering, deduplication, mixing and packing.

The operators take a DataFrame of documents with an integer `doc_id` and a `text`. Unless documented
otherwise, they preserve every input row and column and add their results as columns:

- Null text is treated as empty, and text is never truncated.
- IDs may be null or duplicated. Each row is a separate document.
- An output column replaces an input column of the same name. Other columns pass through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
