"""Preparing text corpora for language-model training.

Each module holds one operator from DataFrames to DataFrames; the functions in
:mod:`itemsim.llm.queries` apply them to a folder of tables.  Nothing else in
the library imports this subpackage.
"""
