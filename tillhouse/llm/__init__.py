"""LLM training data preparation: filtering, deduplication, sanitisation and mixing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column and, unless documented
otherwise, return every row with result columns added. They all handle edge cases the same way:

* An output column overwrites an input column of the same name; all other columns pass through.
* Null text is treated as an empty string, and texts are always processed in full.
* Invalid UTF-8 bytes, which Parquet strings can contain, are decoded as U+FFFD.
* Rows with the same id and text get the same results. Ids may be null or duplicated.
* Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
