"""Building blocks of the demand jobs, each a function of DataFrames."""
