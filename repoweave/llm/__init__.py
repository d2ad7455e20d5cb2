"""Operators that turn raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

* null text is treated as an empty string, and text is never truncated;
* duplicate rows each get their own result, and empty input produces empty output;
* other columns pass through unchanged, except that an output column overwrites one of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize task code and models by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
