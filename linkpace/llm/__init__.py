"""Text preprocessing for model training: filtering, deduplication, search, mixing and tokenization.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
