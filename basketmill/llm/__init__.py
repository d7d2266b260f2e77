"""Prepare text corpora for language-model training.

============  ============================================================================
``warc``      Write web archives, make whole-file gzip seekable and read records by index
``extract``   Main-text extraction from HTML using a decision tree over flat text blocks
``licenses``  License detection using known sentences and ordered rules
``quality``   Quality filtering by rules and robust outlier distances per language and source
``toxicity``  Toxicity classification using a chain of linear classifiers
``simhash``   Near-duplicate detection using SimHash and multi-index hashing
``imatch``    I-Match fingerprints over randomised lexicons
``backoff``   N-gram model log-probabilities using a backoff automaton
``pieces``    SentencePiece tokenisation with merge-based (BPE) vocabularies
``packing``   Fixed-length sequence packing using matching and best fit
============  ============================================================================

A *document table* has ``doc_id bigint`` and ``text string``. Unless an operator says otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD;
- every row is processed, so duplicate rows produce duplicate results and null ids stay null;
- other columns are ignored regardless of their names; filters pass them through unchanged;
- an empty table produces an empty result with the usual schema.

Task code is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
