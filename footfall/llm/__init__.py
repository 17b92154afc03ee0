"""Text corpus preparation for language model training: cleaning, deduplication, scanning, tokenization, packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- null text is treated as empty, and an empty input produces an empty result;
- ``doc_id`` may be null or non-unique, and every input row is processed, including duplicates;
- other columns may have any name, and an output column overwrites an input column of the same name;
- each text is processed whole, so memory usage scales with the longest text rather than the partition size.
"""
