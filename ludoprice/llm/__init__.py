"""Operators that prepare a text corpus for language-model training.

Each operator takes a DataFrame and names of columns, keeps the other columns
and adds its own result, so operators chain into a pipeline.  Texts are read
whole; a null text counts as an empty one unless an operator says otherwise.
"""
