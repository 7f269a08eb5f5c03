"""Text corpus preprocessing for language model training.

Operators take ``documents`` with ``doc_id`` (an integer) and ``text``, and share these conventions:

- Null text is treated as an empty string, and texts are never truncated.
- Rows with a null id cannot be referenced and are excluded.
- Other columns are ignored or passed through. An output column overwrites one of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
