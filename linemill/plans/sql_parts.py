"""DuckDB expressions shared by the reference SQL queries."""

TAB = "chr(9)"

# Patterns for hex-encoded UTF-8: valid sequences, and the longest prefixes of truncated ones.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_START = "(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)"
_FOUR_BYTE_START = "(?:F0[9AB].|F[1-3][89AB].|F48.)"
_VALID_UTF8_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_START}{_CONTINUATION_BYTE}|{_FOUR_BYTE_START}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_UTF8_SEQUENCE = (
    f"{_THREE_BYTE_START}|{_FOUR_BYTE_START}(?:{_CONTINUATION_BYTE})?|.."
)


def split(separator: str = TAB) -> str:
    """Build SQL that splits ``line`` into fields, dropping trailing empty fields."""
    stripped = f"rtrim(line, {separator})"
    return (
        f"CASE WHEN line = '' THEN [''] WHEN {stripped} = '' THEN [] "
        f"ELSE string_split({stripped}, {separator}) END"
    )


def integer(text: str, sql_type: str = "INTEGER") -> str:
    """Build SQL that parses an optionally signed integer, returning null for invalid input."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END"


def strict_timestamp(text: str, pattern: str) -> str:
    """Build SQL that parses a timestamp with ``pattern``; null unless it round-trips exactly."""
    parsed = f"try_strptime({text}, '{pattern}')"
    is_valid = f"strftime({parsed}, '{pattern}') = {text} AND year({parsed}) > 0"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def from_epoch(ticks: str, millis_per_tick: int) -> str:
    """Build SQL that converts Unix epoch ticks to a timestamp; null outside years 1 to 9999."""
    millis = f"CAST({ticks} AS HUGEINT) * {millis_per_tick}"
    return (
        f"CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 "
        f"THEN epoch_ms(CAST({millis} AS BIGINT)) END"
    )


def utf8_hash(text: str) -> str:
    """Build SQL that hashes a key's signed UTF-8 bytes."""
    signed_byte = "xor(CAST('0x' || digits AS BIGINT), 128) - 128"
    hex_pairs = f"regexp_extract_all(hex(encode({text})), '..')"
    return _polynomial_hash(
        f"list_transform({hex_pairs}, lambda digits: {signed_byte})", 1
    )


def utf16_hash(text: str) -> str:
    """Build SQL that hashes a key's UTF-16 code units."""
    code_units = (
        "CASE WHEN unicode(c) < 65536 THEN [unicode(c)] "
        "ELSE [55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024] END"
    )
    characters = f"regexp_extract_all({text}, '(?s).')"
    return _polynomial_hash(
        f"CAST(flatten(list_transform({characters}, lambda c: {code_units})) AS BIGINT[])",
        0,
    )


def decode_utf8(value: str) -> str:
    """Build SQL that decodes bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    sequences = f"regexp_extract_all(hex({value}), '{_VALID_UTF8_SEQUENCE}|{_INVALID_UTF8_SEQUENCE}')"
    sanitized = f"CASE WHEN regexp_full_match(s, '{_VALID_UTF8_SEQUENCE}') THEN s ELSE 'EFBFBD' END"
    return f"decode(unhex(array_to_string(list_transform({sequences}, lambda s: {sanitized}), '')))"


def _polynomial_hash(values: str, seed: int) -> str:
    reducer = "lambda h, x: (31 * h + x) & 2147483647"
    return f"list_reduce({values}, {reducer}, CAST({seed} AS BIGINT))"
