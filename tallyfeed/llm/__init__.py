"""Operators that prepare text for training language models.

Each module holds one operator that works on DataFrames, and a
``run_<name>(spark, tables_dir)`` function that applies it to whole tables.
Operators read only the columns they are told to use, so other columns of any
name do no harm. Nothing outside this subpackage imports it.
"""
