"""Column expressions: timestamp and ID parsing, number parsing, CSV text.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark functions, so it runs inside whole-stage code generation and can be
used alike in batch and streaming plans.
"""
