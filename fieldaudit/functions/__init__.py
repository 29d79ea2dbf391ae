"""Column expressions shared by the operators: text normalisation, option cells, periods and hashing.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it stays inside
whole-stage code generation.
"""

from fieldaudit.functions.text import (
    clean_email, first_digits, is_test_name, not_equal_null_safe, reorder_last_first, strip_unit_label,
)
