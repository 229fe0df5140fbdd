"""Column expressions: parsing, URL rules, subscriber rules and bandings.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation.
"""
