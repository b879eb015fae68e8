"""DataFrame-in, DataFrame-out operators.

Each operator is a plain function over DataFrames with column names and
thresholds as parameters; none of them reads or writes files.
"""
