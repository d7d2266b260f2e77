"""DataFrame-in, DataFrame-out operators. None of them reads or writes a caller-supplied path."""
