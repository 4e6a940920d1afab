"""Corpus preparation for language model training: extraction, filtering, deduplication and tokenisation.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have a ``url`` and ``html``. All
operators treat null text as empty, process texts in full, and return an empty result for empty input.
Operators that add columns overwrite columns of the same name and pass all others through. Operators that
define their own output schema ignore extra input columns. Filters preserve the input columns exactly.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
