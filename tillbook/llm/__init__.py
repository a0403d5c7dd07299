"""Operators that turn a table of documents into training data for language models.

A documents DataFrame has an integer ``doc_id`` and a ``text`` column. Every operator returns its
input rows with result columns added, and handles edge cases in the same way:

- Null text is treated as empty. There is no length limit; each text is processed in full.
- Duplicate rows (same id and text) are all returned, with the same result.
- Rows with the same id but different text are distinct documents. Null ids sort last.
- Other columns pass through, but a result column replaces an input column of the same name.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
