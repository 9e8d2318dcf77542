"""Operators that turn crawled pages and raw documents into training data for language models.

Document DataFrames require ``doc_id`` and ``text`` columns. Page DataFrames require ``page_id``,
``url`` and ``html``. Unless a function documents otherwise:

- null text is treated as empty, and text is never truncated;
- IDs may be null or duplicated, and each input row gets its own result;
- empty input produces an empty result with the usual schema;
- extra columns are ignored regardless of their names. Filters pass them through unchanged.

Nothing else in the library depends on this package.
"""
