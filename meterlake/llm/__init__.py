"""Prepare text for language-model training: filtering, deduplication, scoring, formatting, mixing and sharding.

The package also aligns tokenizers, and clusters and searches embeddings (``vec_id`` and ``embedding`` columns).
Text operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Rows with the same ``doc_id`` and ``text`` are one document. Every such row is returned, with the same result.
- Rows that share only their ``doc_id`` are separate documents. A null id is allowed and sorts last.
- Extra columns are passed through. An output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to the directory set by ``spark.checkpoint.dir``, so they survive executor loss.
"""
