"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

Documents are rows with an integer `doc_id` and a `text`. Throughout the package, null text is treated as
empty, texts are processed in full, other columns are ignored, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
