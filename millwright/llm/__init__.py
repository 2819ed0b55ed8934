"""Text corpus preprocessing for language model training: filtering, deduplication, archives and tokenization.

Documents are rows with an integer `doc_id` and a `text` column. Operators read only their documented
columns, so extra columns can have any name. Operators that filter or rewrite documents pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
