"""Prepare text for language model training: filtering, deduplication, mixing and packing.

The operators take DataFrames; ``queries`` applies each to a folder of tables. They share these
conventions:

* A document has an integer ``doc_id`` and a ``text``. A *word* is a run of characters other than
  ASCII whitespace, and text offsets are zero-based and measured in code points.
* Extra columns never affect an operator. Any with the same name as an output column is replaced.
* Empty input produces an empty result with the usual schema.
* Results depend on the rows and the seed, not on row order or partitioning.
"""
