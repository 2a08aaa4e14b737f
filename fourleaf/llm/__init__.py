"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame and preserves its columns unless documented otherwise. An output column replaces
an input column of the same name. `jobs` applies the operators to the tables in a data folder.
"""
