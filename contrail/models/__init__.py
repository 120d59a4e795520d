"""Models of flight behaviour, delays and traffic.

Each model aggregates the data into weighted grid cells or feature combinations in one pass, then
fits on the aggregates. Fitting therefore costs about the same at any data size and doesn't depend
on how the input was partitioned.
"""
