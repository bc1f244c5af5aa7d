"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames. `wardcast.llm.queries` applies them to a
folder of tables; nothing else in the library depends on this package.
"""
