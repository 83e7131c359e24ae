"""Column expressions for raw cells: text, numbers, labels, categories, keys and percentages.

Arguments are column names or Spark SQL expressions. The returned expressions use only built-in
functions, so they stay inside whole-stage code generation.
"""
