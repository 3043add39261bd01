"""String normalization for labels and keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalogue labels have an optional sort prefix such as "a. " and levels separated by " - ".
# The unescaped dot matches any character, so "to go" also loses its first word. Published
# categories depend on this behaviour, so do not tighten the pattern.
LABEL_PREFIX_PATTERN = "^[a-z]. "
LABEL_LEVEL_SEPARATOR = " - "


def clean_category(label: Column | str) -> Column:
    """Turn a raw label into the reported category: ' a. Drink - Soda' becomes 'Drink Soda'.

    Only plain spaces are trimmed, case is kept and null stays null.
    """
    unprefixed = F.regexp_replace(F.trim(label), LABEL_PREFIX_PATTERN, "")
    return F.replace(unprefixed, F.lit(LABEL_LEVEL_SEPARATOR), F.lit(" "))


def fold_ascii(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters so manually entered codes can be compared.

    Non-ASCII letters are unchanged, so the result is independent of locale and Unicode version.
    """
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def significant_digits(text: Column | str) -> Column:
    """Strip non-digits from a phone or ID number; null for placeholders such as '000-000'."""
    digits = F.regexp_replace(text, "[^0-9]+", "")
    return F.when(digits.rlike("[1-9]"), digits)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the entire string matches. Anchoring with `$` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
