"""Spark SQL fragments for strict parsing of text fields and paths.

Spark's casts accept padding, signs, ``NaN`` and more, so fields are validated against a regex
before casting. Each decoder returns null for a field that does not match.
"""

# Regex patterns for the fields in the exchange's files.
ID_PATTERN = "[0-9]{1,18}"
DATE_PATTERN = "(?!0000)[0-9]{8}"
MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
TIME_PATTERN = MINUTE_PATTERN + ":[0-5][0-9]"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def _if_matches(text: str, pattern: str, value: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN {value} END"


def _parse_seconds(text: str, units: tuple[int, ...]) -> str:
    return " + ".join(
        f"try_cast(substr({text}, {1 + 3 * i}, 2) AS INT) * {unit}"
        for i, unit in enumerate(units)
    )


def decode_text(text: str) -> str:
    """Return the text unchanged, even if it is empty."""
    return text


def decode_symbol(text: str) -> str:
    """Return the text unchanged, or null if it is empty."""
    return f"CASE WHEN {text} != '' THEN {text} END"


def decode_id(text: str) -> str:
    """Parse a trade ID."""
    return _if_matches(text, ID_PATTERN, f"try_cast({text} AS BIGINT)")


def decode_number(text: str) -> str:
    """Parse a decimal number with an optional exponent. Double overflow yields infinity."""
    return _if_matches(text, NUMBER_PATTERN, f"try_cast({text} AS DOUBLE)")


def decode_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` date."""
    iso_date = (
        f"concat_ws('-', left({text}, 4), substr({text}, 5, 2), substr({text}, 7))"
    )
    return _if_matches(text, DATE_PATTERN, f"try_cast({iso_date} AS DATE)")


def decode_minute(text: str) -> str:
    """Parse ``HH:mm`` into seconds since midnight."""
    return _if_matches(text, MINUTE_PATTERN, _parse_seconds(text, (3600, 60)))


def decode_time(text: str) -> str:
    """Parse ``HH:mm:ss`` into seconds since midnight."""
    return _if_matches(text, TIME_PATTERN, _parse_seconds(text, (3600, 60, 1)))


def name_stem(path: str) -> str:
    """Extract the base name of a file or directory, up to the first dot."""
    return f"substring_index(substring_index({path}, '/', -1), '.', 1)"


def parent_folder(path: str) -> str:
    """Extract the parent directory of a path, without the trailing slash."""
    return (
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )
