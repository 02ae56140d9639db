"""Text corpus preprocessing for language model training.

The operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Other
columns are ignored regardless of name, or passed through unchanged by functions that filter or
edit documents. Null text is treated as an empty string, and empty input gives an empty result.
Each operator documents how it handles ties, duplicate rows and null ids.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
