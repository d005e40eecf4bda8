"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames (or writes files below a
folder the caller names); ``jobs`` holds the ready-made queries over a folder of
Parquet tables (``documents``, ``labels``, ``embeddings``, ``pages``, ``benchmark``).

* ``toxicity``          - learned lexicon, spelling-tolerant matching, context scores
* ``repeated_passages`` - passages of many bytes that occur more than once
* ``bpe``               - byte-pair encoding and decoding
* ``sharding``          - two-pass shuffle into training shards
* ``near_duplicates``   - documents that share most of their word shingles
* ``privacy``           - personal data, and terms that give it away
* ``mixing``            - source mixtures of a target size
* ``repeated_lines``    - lines that nearly repeat an earlier line
* ``quality_rules``     - quality measures and learned rule lists
* ``vector_neighbours`` - near-duplicate embeddings
* ``centroid_clusters`` - clusters of embeddings, in exact integer arithmetic
* ``archives``          - web pages in WARC archives, with an index of their history
* ``resampling``        - documents drawn by their likeness to a target collection
"""
