"""Text preprocessing for LLM training: extraction, filtering, deduplication, scoring, tokenisation and packing.

The operators take a DataFrame of documents, web pages or conversation turns.
``millrace.llm.jobs`` applies each of them to a directory of tables. Nothing else in Millrace imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so executors do not need Millrace installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
