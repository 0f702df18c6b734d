"""Column expressions: number parsing, recodes, dates, scores and hashes.

Each function takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so they run inside whole-stage code generation.
"""
