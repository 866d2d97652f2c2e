"""Prepare a text corpus for language-model training: filter, deduplicate, mix and pack it.

Operators resolve their input columns by name (``doc_id`` and ``text``, or ``vec_id`` and
``embedding``) and are unaffected by extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need shelfspark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
