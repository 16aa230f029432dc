"""Key hashes reproducible outside Spark, for shard assignments that external systems rely on."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

HashKind = Literal["utf8", "utf16"]

# Both hashes iterate h = 31 * h + x and keep the low 31 bits.
_MULTIPLIER = 31
_MASK = 2147483647


def key_hash(key: Column, kind: HashKind = "utf8") -> Column:
    """Return a non-negative bigint hash of the key's string value, or null for a null key.

    ``"utf8"`` hashes the signed UTF-8 bytes with seed 1, as Hadoop does for ``Text`` keys.
    ``"utf16"`` hashes the UTF-16 code units with seed 0, as Java does for strings.
    """
    text = key.cast("string")
    if kind == "utf8":
        # Latin-1 maps each byte to one character, so both variants can iterate over characters.
        text = F.decode(text.cast("binary"), "ISO-8859-1")
        seed = 1
        update_fn = _update_hash_with_byte
    elif kind == "utf16":
        seed, update_fn = 0, _update_hash_with_char
    else:
        raise ValueError(f"kind must be 'utf8' or 'utf16', not {kind!r}")
    seed_col = F.lit(seed).cast("long")
    return F.when(text == "", seed_col).otherwise(
        F.aggregate(F.split(text, ""), seed_col, update_fn)
    )


def shard_number(key: Column, num_shards: int, kind: HashKind = "utf8") -> Column:
    """Return the zero-based shard index of a key: its hash modulo ``num_shards``."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    return (key_hash(key, kind) % num_shards).cast("int")


def _update_hash(state: Column, code_unit: Column) -> Column:
    return (state * _MULTIPLIER + code_unit).bitwiseAND(_MASK)


def _update_hash_with_byte(state: Column, character: Column) -> Column:
    return _update_hash(state, F.ascii(character).bitwiseXOR(128) - 128)


def _update_hash_with_char(state: Column, character: Column) -> Column:
    code_point = F.ascii(character)
    high = F.shiftright(code_point - 0x10000, 10) + 0xD800
    low = code_point.bitwiseAND(0x3FF) + 0xDC00
    return F.when(code_point < 0x10000, _update_hash(state, code_point)).otherwise(
        _update_hash(_update_hash(state, high), low)
    )
