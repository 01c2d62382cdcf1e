"""DataFrame-in, DataFrame-out transformations.  Operators do no I/O and collect nothing."""
