"""SQL expressions for cleaning raw text and parsing it into typed values.

Each function takes an SQL expression, usually a column name, and returns one. ``hiremart.schema``
declares its rules in the same form, so both can be combined in one ``selectExpr``. Text that can't
be parsed becomes null, whether or not the session is in ANSI mode.
"""

from __future__ import annotations

from hiremart.schema import MONEY

# Space, tab, carriage return and line feed, escaped for an SQL string literal.
PADDING = r" \t\r\n"


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only whitespace."""
    # Whitespace sorts before '!', so a cheap comparison short-circuits for nearly every value.
    return f"({text} < '!' AND btrim({text}, '{PADDING}') = '')"


def cleaned(text: str) -> str:
    """Trim surrounding whitespace and convert blank text to null. Case is preserved."""
    return f"IF({is_blank(text)}, NULL, btrim({text}, '{PADDING}'))"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    """Cast the text to ``sql_type`` if it matches ``pattern``, ignoring surrounding whitespace."""
    is_match = rf"{text} RLIKE '^[{PADDING}]*+{pattern}[{PADDING}]*+\\z'"
    return f"IF({is_match}, try_cast({text} AS {sql_type}), NULL)"


def parse_date(text: str) -> str:
    """Parse a valid date in strict YYYY-MM-DD format, in year 0001 or later."""
    return _cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def parse_money(text: str) -> str:
    """Parse a plain decimal number, rounding half away from zero to cents."""
    return _cast_if_matches(text, "[+-]?[0-9]++(?:[.][0-9]++)?", MONEY)


def extract_digit_runs(text: str) -> str:
    """Extract all runs of ASCII digits from the text, in order."""
    return f"regexp_extract_all({text}, '[0-9]+', 0)"


def parse_comma_list(text: str) -> str:
    """Split on commas into distinct, trimmed, non-empty entries; null gives an empty array."""
    entry_pattern = f"[^,{PADDING}](?:[^,]*[^,{PADDING}])?"
    return f"array_distinct(regexp_extract_all(coalesce({text}, ''), '{entry_pattern}', 0))"


def clean_array_entries(entries: str) -> str:
    """Trim and deduplicate array elements, dropping blanks and nulls; null gives an empty array."""
    trimmed = (
        f"transform(coalesce({entries}, array()), entry -> btrim(entry, '{PADDING}'))"
    )
    return f"array_except({trimmed}, array('', NULL))"
