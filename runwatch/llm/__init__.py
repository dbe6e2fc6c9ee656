"""Preparing training data for language models: filters, near-duplicates, formats and mixtures.

Every operator takes and returns DataFrames. ``runwatch.llm.queries`` applies each of them, with
production parameters, to a folder of tables.
"""
