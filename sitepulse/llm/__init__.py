"""Preparation of text corpora for language-model training.

Each module is one operator over a table of documents (an id column and a
text column) with a general function on DataFrames and a job that applies it
to the ``documents`` table of a folder:

* ``simhash``       near-duplicate groups by SimHash fingerprints
* ``pii``           personal data
* ``token_file``    token-id files with Elias-Fano document boundaries
* ``toxicity``      class-conditional Kneser-Ney toxicity scores
* ``merge_replay``  byte-level BPE by replaying merges over distinct words
* ``recurrent_lm``  log-likelihood under a gated recurrent language model
* ``secrets``       credentials and other secrets
* ``host_quality``  quality rules with verdicts on whole hosts
* ``spot_signatures``  document fingerprints from anchored content words
* ``packing``       training sequences of a fixed length
* ``url_filter``    URL rules and word lists in a memory-mapped digest array
* ``importance``    documents drawn towards a target distribution
* ``whitening``     uncorrelated embedding components of unit variance

Text columns may hold nulls; a null text counts as the empty text.  Work in
Python runs on Arrow batches inside Spark tasks.
"""
