"""Operators that turn a raw text corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text``; null text is treated as empty. Row-level
operators preserve every row and column. Operators that compare documents identify them by id, as
described in :func:`funnelkit.llm.corpus.deduplicate_by_id`. An output column replaces any input
column of the same name.
"""
