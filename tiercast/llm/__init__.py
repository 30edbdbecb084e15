"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenisation.

Operators take and return DataFrames. Those that add columns preserve all input rows, including duplicates, and all
input columns, except that an output column overwrites an input column of the same name. Null text is treated as an
empty string unless an operator documents otherwise. Nothing else in Tiercast depends on this package.
"""
