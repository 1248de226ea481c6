"""Operators that prepare web text for language-model training.

Every operator takes DataFrames and column names, reads only the columns it
names (others are ignored, whatever they are called) and documents the columns
it returns. Thin jobs over whole tables are in :mod:`cohortspark.llm.jobs`.
"""
