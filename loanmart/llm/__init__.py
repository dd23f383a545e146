"""Text preprocessing for language model training.

Unless documented otherwise, each operator returns its input rows with result columns added.
An input column with the same name as a result column is overwritten. All other columns pass
through, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
