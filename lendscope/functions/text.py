"""Text helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space and the four information separators U+001C to U+001F, as inclusive ranges of code points.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _WHITE_SPACE_RANGES for code in range(first, last + 1)
)

# Also escape dollar signs, because Spark's variable substitution would replace ${name} with a config value.
_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def strip_sql(sql_expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace; Spark's ``trim`` only removes plain spaces.

    Trimming scans the whole trim character set, so pure ASCII input (the common case) uses only its ASCII prefix.
    The set is written as a hex literal to keep its line breaks out of query plans.
    """
    trim_bytes = WHITE_SPACE.encode()
    num_bytes = f"if(octet_length({sql_expr}) = char_length({sql_expr}), {sum(map(str.isascii, WHITE_SPACE))}, {len(trim_bytes)})"
    return (
        f"btrim({sql_expr}, string(substring(X'{trim_bytes.hex()}', 1, {num_bytes})))"
    )


def strip(column: str) -> Column:
    return F.expr(strip_sql(f"string(`{column}`)"))


def to_sql_literals(values: Iterable[str]) -> str:
    """Format values as a comma-separated list of escaped SQL string literals."""
    return ", ".join(f"'{value.translate(_SQL_ESCAPES)}'" for value in values)
