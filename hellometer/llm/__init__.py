"""Text preprocessing for language-model training: filtering, deduplication, scoring, tokenising and sharding.

Each operator takes a DataFrame of documents with a string ``text`` column and, if it compares documents, an integer
``doc_id`` column. Unless documented otherwise, it returns every input row exactly once, with the result columns
added. A result column overwrites an input column of the same name; all other columns are preserved. Empty input
produces empty output.

The rest of the library doesn't depend on this package.
"""
