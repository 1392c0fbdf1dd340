"""Operators for building language-model training corpora.

Each module holds one operator, usable on any DataFrame; ``queries`` applies
them to the corpus tables (documents, pages, benchmark, labels, embeddings).
Nothing else in the library imports this package.

Python code that runs on the executors is sent to them with each job, so only
the driver needs this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
