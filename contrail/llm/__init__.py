"""Text preprocessing operators for LLM training. The rest of the library does not depend on them.

Documents are rows with `doc_id` and `text` columns. Extra columns never affect an operator,
regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
