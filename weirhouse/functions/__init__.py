"""Spark SQL expression builders.

Every function takes SQL expressions (usually column names) and returns a SQL expression. Using strings instead of
``Column`` objects lets stored views and DataFrames (via ``selectExpr`` or ``F.expr``) share the same logic.
No expression depends on the session time zone or ANSI mode.
"""
