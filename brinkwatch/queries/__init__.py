"""Built-in queries. Each takes a SparkSession and an input folder, uses the default models and returns a DataFrame.

Queries that write tables use a temporary warehouse that lasts until the application ends. These functions are thin
wrappers around `brinkwatch.plans` and `brinkwatch.operators`; use those directly to persist tables or change a model.
"""
