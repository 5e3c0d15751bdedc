"""Operators that prepare text corpora for language-model training.

Each module holds one operator; :mod:`leavescreen.llm.jobs` runs them over the
tables ``documents``, ``pages`` and ``embeddings`` of a folder.
"""
