"""Preparing text for training language models.

One module per operator, each a function from DataFrames to a DataFrame:

- ``shingle_join``: exact Jaccard join of word-shingle sets, near-duplicate groups
- ``secret_scan``: credentials by pattern and by character Markov models
- ``token_files``: token ids in a bit-packed block format
- ``packing``: training sequences of fixed length from cutting-stock patterns
- ``line_dedup``: lines that repeat within a few edits
- ``mixing``: weighted sampling of sources to target shares
- ``repeats``: long word sequences that occur more than once
- ``fingerprints``: bottom-k sketches of documents
- ``embeddings``: near-duplicate vectors by binary codes
- ``toxicity``: a string-kernel classifier
- ``quality``: a quadratic discriminant over document statistics
- ``dialogue_repair``: the cheapest edits that make a conversation alternate properly
- ``dialogue_trie``: shared beginnings of conversations as a tree

``queries`` applies them to the tables of a folder. Intermediate tables are
written below ``spark.checkpoint.dir``.
"""
