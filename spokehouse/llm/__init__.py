"""Text preprocessing for language model training: cleaning, deduplication, mixing and sharding.

Unless documented otherwise, an operator returns one row per input row, including duplicate rows
and null ids. It preserves other columns, and its output columns replace any with the same name.
Null text is treated as empty, long text is never truncated, and an empty input produces an
empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
