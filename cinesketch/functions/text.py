"""Title, genre and token expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year is four ASCII digits in parentheses, e.g. "(1999)"; "(2001-2005)" is not one.
YEAR_PATTERN = r"\(([0-9]{4})\)"
# The same group together with all white space (Unicode included) directly around it.
YEAR_WITH_SPACE_PATTERN = r"(?U)\s*\([0-9]{4}\)\s*"
# Genre lists are packed with a literal vertical bar.
GENRE_SEPARATOR = r"\|"
# Tokens are maximal runs of non-white-space characters, Unicode white space included.
TOKEN_PATTERN = r"(?U)\S+"
# Defaults used when cleaning missing values.
UNKNOWN_GENRE = "Unknown"
NO_TAG = "No Tag"


def release_year(title: Column) -> Column:
    """First '(dddd)' in the title as an int, else NULL."""
    digits = F.regexp_extract(title, YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def clean_title(title: Column) -> Column:
    """Title with every '(dddd)' and the white space around it removed."""
    return F.regexp_replace(title, YEAR_WITH_SPACE_PATTERN, "")


def split_genres(genres: Column) -> Column:
    """Genre pieces exactly as written; a trailing bar leaves an empty piece; NULL stays NULL."""
    return F.split(genres, GENRE_SEPARATOR, -1)


def genres_or_unknown(genres: Column) -> Column:
    """Genre pieces, with ['Unknown'] for a missing list."""
    return F.coalesce(split_genres(genres), F.array(F.lit(UNKNOWN_GENRE)))


def tokenize(text: Column) -> Column:
    """White-space tokens of a text, case kept; NULL or blank text gives []."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
