"""Query building blocks over DataFrames."""
