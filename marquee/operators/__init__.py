"""DataFrame -> DataFrame building blocks. Each returns a lazy DataFrame, except where
a small job must run first: the skew-safe join counts its keys to find hot ones."""
