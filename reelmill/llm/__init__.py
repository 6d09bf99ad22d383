"""Operators that prepare a text corpus for training a language model.

- ``html``: main content extraction from web pages.
- ``quality`` and ``toxicity``: classifiers trained on document labels.
- ``jaccard``: exact computation of near-duplicate pairs and clusters.
- ``decontamination``: benchmark contamination detection.
- ``pii``: PII detection and redaction.
- ``neighbours``: nearest-neighbour search over embeddings.
- ``bpe`` and ``token_files``: tokenization and compact token id storage.
- ``sharding``: stable assignment of rows to shards.
- ``queries``: entry points that run these operators on a directory of Parquet tables.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite existing columns of the same name and preserve all others.
"""
