"""DataFrame-in, DataFrame-out operators. Compose them with ``DataFrame.transform``."""
