"""Text preprocessing for language-model training: filtering, deduplication, mixing, formatting and tokenization.

Operators take *documents*, a DataFrame with ``doc_id`` (integer) and ``text`` columns. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
