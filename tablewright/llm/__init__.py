"""Operations for preparing language-model training data.

Each module holds one operation with a general interface over DataFrames, and
a job that applies it to a folder of input tables.
"""
