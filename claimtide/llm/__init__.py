"""Prepare text for training language models: filter, deduplicate, redact, mix and tokenize it.

Nothing outside this package depends on it. Unless an operator documents otherwise, null text is
treated as empty, duplicate rows get identical results, empty input produces empty output, and
output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
