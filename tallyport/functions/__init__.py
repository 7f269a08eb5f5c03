"""Row-level logic as Spark SQL expression strings.

Each function takes and returns SQL strings for ``selectExpr``, ``where`` or ``expr``. A whole
expression is sent to the JVM in one call and is evaluated entirely in generated code.
"""
