"""DataFrame -> DataFrame operators that chain with ``df.transform``."""
