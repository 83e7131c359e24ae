"""Report functions that take `(spark, source)` and return a DataFrame without publishing it."""
