"""Turn a text corpus into training data for language models: filter, deduplicate, score, shuffle and pack it.

Operators take a DataFrame of documents and read its `doc_id` (integer) and `text` columns. Other columns are ignored
unless an operator is documented to pass them through, so their names can't collide with the operator's own columns.
"""
