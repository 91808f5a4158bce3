"""DataFrame transforms. Each takes and returns a DataFrame and chains with ``DataFrame.transform``."""
