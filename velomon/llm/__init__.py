"""Operators for preparing text corpora: near-copy search, repeated text, quality, language,
decontamination, token counts, page extraction, mixing, and nearest neighbours.

Nothing else in the library imports this package. The operators take DataFrames and column
names; each module ends with a function of ``(spark, table_dir)`` that applies its operator to
a whole table.
"""
