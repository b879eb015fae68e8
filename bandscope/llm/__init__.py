"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents``-like table (an id column
and a text column; other columns are allowed and ignored unless named):

* ``language``       language of each text from bit-sliced n-gram filters
* ``packing``        token sequences of near-equal length by multiway differencing
* ``simhash``        near-duplicate groups from a binary-trie self-join of fingerprints
* ``toxicity``       toxic passages as maximal scoring segments
* ``exact_dedup``    a persistent digest index that new documents are checked against
* ``html_text``      the article of a web page by two-pass block rules
* ``secrets``        credentials in text, told from copied examples by who holds them
* ``line_quality``   line-first cleaning and repetition figures
* ``mixing``         sources mixed to target weights by subset-sum budgets
* ``substrings``     repeated byte passages from suffix arrays
* ``divergence``     how far sources differ in their words, from run-length columns
* ``filter_audit``   how text filters overlap in every order, with exact Shapley values
* ``chat_format``    chat records of many layouts in one training template

``queries`` applies each of them to whole input tables.

Functions sent to executors are pickled by value, so executors need numpy,
pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
