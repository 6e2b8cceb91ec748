"""Column expressions for cleaning text and normalizing it for comparison."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate

# The 29 whitespace characters removed by Unicode-aware stripping. Spark's trim only removes U+0020 by default.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITE_SPACE_LITERAL = "".join(f"\\u{ord(character):04X}" for character in WHITE_SPACE)


def cleaned(name: str) -> Column:
    """Trim leading and trailing whitespace from the named column and convert empty strings to null."""
    return expr(f"nullif(btrim(`{name}`, '{_WHITE_SPACE_LITERAL}'), '')")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
