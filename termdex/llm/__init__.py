"""Operators for language-model training data: deduplication, filters, mixing, packing, storage.

Every operator takes and returns DataFrames and works on whole tables.
``termdex.llm.queries`` applies each one to the tables of a folder, and
``corpus_pipeline`` chains five of them into one corpus build.
"""
