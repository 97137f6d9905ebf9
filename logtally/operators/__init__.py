"""DataFrame transformations, from generic ordering and skew-handling operators to reports."""
