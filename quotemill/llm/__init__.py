"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, every operator follows these rules:

- Texts are never truncated, regardless of length.
- Other columns pass through, regardless of name. An output column replaces an input column of the
  same name.
- Rows with the same id and text are duplicates of one document and get identical results. Where
  order matters, documents are ordered by id, nulls last, with ties broken by a hash of the text.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
