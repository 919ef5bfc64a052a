"""Preparing text and vectors for training language models.

Operators take DataFrames with ``doc_id`` and ``text`` (or ``vec_id`` and
``embedding``) and work on whole tables; ``queries`` applies them to a corpus
folder.
"""
