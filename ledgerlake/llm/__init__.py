"""Operators that prepare text corpora for language-model training.

Nothing outside this package imports it.  Every operator takes and returns DataFrames; work that
built-in expressions cannot state runs in Arrow batches, so Spark still deals and shuffles it.
"""
