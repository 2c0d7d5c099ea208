"""Text corpus preparation for language-model training: filtering, deduplicating, sanitising, mixing and tokenizing.

The operators read the columns ``doc_id``, ``text`` and ``source`` of documents, ``url`` of pages, and ``vec_id``,
``embedding`` and ``label`` of vectors. Extra columns do not affect the results, and output columns overwrite
passthrough columns of the same name. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
