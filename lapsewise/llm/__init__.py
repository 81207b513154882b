"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
document any other required input. Unless stated otherwise, they follow these conventions:

- Null text is treated as an empty string, and long text is never truncated.
- Rows are independent: duplicate rows and null or duplicate ``doc_id``s get no special handling.
- Empty input produces an empty result with the usual schema.
- Added columns overwrite input columns of the same name; all other columns are preserved.
- Words are delimited by ASCII whitespace: spaces, tabs, and line and page breaks.

Nothing else in lapsewise depends on this package.
"""
