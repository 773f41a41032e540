"""Document intake, page splitting, language detection and OCR as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
