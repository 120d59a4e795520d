"""Reusable DataFrame transformations.

`responses`, `conform`, `cleaning` and `legs` handle data preparation. The other modules provide
general-purpose ordering, join and iterative algorithms that are robust to data skew.
"""
