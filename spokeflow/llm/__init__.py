"""Text corpus preprocessing for language model training. Not used by the rest of the library."""

import sys

from pyspark import cloudpickle

# Much of this package runs in tasks. Pickle it by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
