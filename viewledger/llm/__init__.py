"""Prepare text corpora for language-model training: filter, deduplicate, mix, tokenize, search.

Document operators read the `doc_id` and `text` columns and are unaffected by other columns,
regardless of their names. Nothing else in the library depends on this subpackage.
"""
