"""Operators that turn a web crawl into training data for language models.

Unless documented otherwise, each operator reads an integer ``doc_id`` column and a ``text`` column, and
handles edge cases as follows:

* Other columns are ignored, regardless of their names.
* Null text is treated as an empty string. Text is never truncated.
* Rows with a null ID are ignored.
* Rows with the same ID are deduplicated to one document, keeping the maximum ``text`` value.
* Empty input produces empty output with the usual schema.

Nothing else in the library depends on this package.
"""
