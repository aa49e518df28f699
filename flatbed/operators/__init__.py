"""DataFrame operators: reshaping, feed transforms, validation and skew-safe building blocks."""
