"""Text corpus preprocessing for language model training.

* Filtering: ``line_quality``, ``quality_network``, ``language``, ``url_filter`` and ``licences``.
* Deduplication: ``text_duplicates``, ``vector_duplicates``, ``repeated_passages`` and ``spelling``.
* Training mix: ``mixing``, ``packing``, ``token_counts`` and ``hard_negatives``.
* ``queries`` applies them to a folder of Parquet tables.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
