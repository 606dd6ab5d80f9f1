"""Text corpus preprocessing for language model training.

Documents are rows with a `doc_id` and a `text`. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- A `doc_id` may be null or non-unique. Every row is a document, so a repeated row is a duplicate.
- Other columns are never read, whatever their names. When an operator passes them through, its
  output columns overwrite any with the same name.
- Empty input produces an empty result with the usual schema.

Task memory scales with the longest text, not with the size of the corpus or of any group in it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
