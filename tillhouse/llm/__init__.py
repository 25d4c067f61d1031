"""Operators that turn a crawled corpus into training data for language models.

Document operators take a DataFrame with `doc_id` (an integer) and `text`; page operators take one
with `page_id`, `url` and `html`. No other columns are read, so extra columns may have any name.
Nothing else in the library depends on this package.
"""
