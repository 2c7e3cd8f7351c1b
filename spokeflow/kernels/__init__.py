"""NumPy kernels that operate on a single batch, bounded group or bounded aggregate."""

from pyspark import cloudpickle

from spokeflow.kernels import centres, recursion, transport

# These modules run inside tasks. Pickle them by value so executors don't need the package.
cloudpickle.register_pickle_by_value(centres)
cloudpickle.register_pickle_by_value(recursion)
cloudpickle.register_pickle_by_value(transport)
