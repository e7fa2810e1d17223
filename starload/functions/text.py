"""Column expressions for delimited text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_like, regexp_replace, split, translate

TAB = "\t"
CONTROL_A = "\x01"
# Null marker used in delimited files.
NULL_FIELD = "\\N"
# Characters that common delimited-file readers treat as line or field terminators.
DELIMITERS = "\n\r" + CONTROL_A


def build_char_class(characters: str) -> str:
    """Build a regex character class from ``characters``, escaping each one."""
    return "[" + "".join(f"\\x{{{ord(character):x}}}" for character in characters) + "]"


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. A trailing line break is a mismatch."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a line into an array of fields, preserving empty fields."""
    # Java's split skips regex compilation for a single literal or escaped character.
    return split(line, separator if separator.isalnum() else "\\" + separator)


def replace_delimiters(
    text: Column | str, separator: str, replacement: str = " "
) -> Column:
    """Replace line breaks, U+0001 and the separator so the text can be written as one field."""
    return regexp_replace(text, build_char_class(DELIMITERS + separator), replacement)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
