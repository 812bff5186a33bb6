"""Text operators for preparing language-model training data.

Functions that run inside executor tasks are shipped by value, so workers need
only numpy and pyarrow (and the tokenizer libraries where an operator names them),
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
