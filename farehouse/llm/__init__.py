"""Text preprocessing for language model training. Nothing else in the library depends on this package.

Document operators pass through other input columns and overwrite any that share a name with an output column.
"""

from pyspark import cloudpickle

import farehouse

# Pickle functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(farehouse)
