"""Column functions: cleaning policies, date parts and typed parsing.

All are compositions of built-in Spark SQL expressions, so they stay inside
whole-stage code generation and need no Python at run time.
"""
