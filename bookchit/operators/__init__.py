"""DataFrame transformations that implement each job's logic, independent of input and output paths."""
