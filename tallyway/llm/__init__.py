"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a `text`. Unless an operator says otherwise:

- a null text counts as an empty one, and a text of any length is processed whole;
- words are the runs of characters other than ASCII white space;
- an added column replaces an input column of the same name, and other columns play no part;
- an empty corpus gives an empty result;
- results depend on the rows alone, not on their order or partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
