"""LLM training data preparation: extraction, filtering, deduplication, tokenization and packing.

The operators take documents with an integer `doc_id` and a `text`, or pages with `page_id`, `url` and `html`.
They all follow these conventions:

- Extra columns are ignored, regardless of name. Each operator's docstring lists its output columns.
- Null text is treated as an empty string, and invalid UTF-8 is decoded as U+FFFD. Text is never truncated.
- Null ids are passed through like any other id. Empty input produces empty output.

Nothing else in Spanlake depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party libraries but not Spanlake itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
