"""Business logic, implemented as transformations on typed event DataFrames."""
