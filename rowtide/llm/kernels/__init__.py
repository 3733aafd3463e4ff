"""NumPy and Arrow kernels that each task runs on a bounded partition of the data."""
