"""Conversions that coerce invalid input to null, the library's only representation of a missing value.

These are applied to every column of wide tables, so they are built as SQL strings. That takes one JVM call
per column, whereas the Column API takes dozens.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_sql(value: float) -> str:
    """Return a SQL double literal that round-trips the value exactly."""
    return f"double('{value!r}')"


def finite_sql(expr: str) -> str:
    """Return SQL mapping NaN and infinity to null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs({expr}) < double('Infinity'), {expr}, NULL)"


def parse_sql(expr: str, data_type: str) -> str:
    """Return SQL casting a JSON or CSV value to ``data_type``. Empty, unparseable and non-finite values become null."""
    if data_type == "string":
        return f"IF({expr} = '', NULL, {expr})"
    if data_type == "boolean":
        # Avoid lower(): it makes each executor build Unicode case tables first, which takes seconds.
        return rf"IF({expr} RLIKE r'(?i)^(true|false)\z', try_cast({expr} AS boolean), NULL)"
    if data_type == "double":
        # The lambda avoids a second cast and stops codegen from emitting one method too large to JIT for wide rows.
        double_expr = f"get(filter(array(try_cast({expr} AS double)), x -> abs(x) < double('Infinity')), 0)"
        # The cast alone would also accept Java literals such as 5d, 5f and 0x1p3.
        return f"IF({expr} RLIKE '[dDfFxX]', NULL, {double_expr})"
    return f"try_cast({expr} AS {data_type})"


def safe_div(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null on division by zero regardless of ANSI mode."""
    return F.try_divide(numerator, denominator)
