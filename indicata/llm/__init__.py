"""Preparation of language-model training data: filters, de-duplication, tokens, packing.

Every module holds one operator as functions from DataFrame to DataFrame that
take column names and parameters. ``jobs`` applies them to whole tables. The
operators share these rules unless they state others:

* a null text counts as an empty one, and no row is dropped for it;
* input columns that an operator does not name are ignored or passed through,
  whatever they are called;
* an empty table gives an empty result with the same columns.
"""
