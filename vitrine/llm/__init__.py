"""Operators that prepare text, page and embedding tables for training language models.

Text operators are column functions (``find_secrets``, ``license_notices``,
``encode_text``, ``main_text`` ...): they add to a DataFrame without touching its other
columns, so extra columns of any name are safe. Operators that compare rows take a
DataFrame with its key column and return new tables.
"""
