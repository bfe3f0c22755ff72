"""Prepare training data from a text corpus: cleaning, deduplication, mixing, tokenization and packing.

Every operator takes a DataFrame of documents with a ``text`` column and, where order or identity matters, an
integer ``doc_id``. These rules apply to all operators; see each operator's docstring for additional ones.

- Null text is treated as empty. Texts are processed in full, regardless of length.
- Documents are ordered by ``doc_id``, with nulls last. Ties between different texts are broken by a hash.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect an operator. An input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
