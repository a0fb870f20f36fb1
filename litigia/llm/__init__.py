"""Preparing text corpora for language-model training: counting, encoding, mixing, cleaning and deduplicating documents.

Every operator takes DataFrames and returns a DataFrame. Documents have a
unique integer `doc_id`, a `text` that may be null (read as empty) and any
further columns, which never clash with the columns an operator makes
because each operator first selects the columns it needs.
"""
