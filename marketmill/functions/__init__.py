"""Row-level expressions.

``documents``, ``forms`` and ``keys`` take and return SQL strings instead of columns, because the
staging models are published as catalog views and Spark defines those in SQL. DataFrame code
reuses the same expressions through ``selectExpr``, ``where`` and ``expr``.
"""
