"""Hashing and masking of user and tenant ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashed id is the first 16 lowercase hex digits of a SHA-256 digest.
HASH_DIGITS = 16
HASHED_ID_PATTERN = rf"\A[0-9a-f]{{{HASH_DIGITS}}}\z"


def _short_hash(column: Column | str) -> Column:
    return F.substring(F.sha2(column, 256), 1, HASH_DIGITS)


def hash_user_id(column: str) -> Column:
    """Hash a raw user id the same way the clients do. A null or empty id means no user and yields null."""
    return F.when(F.col(column) != "", _short_hash(column))


def is_hashed(column: Column | str) -> Column:
    """Check whether an id matches the hashed id format. A null id yields null."""
    return F.rlike(column, F.lit(HASHED_ID_PATTERN))


def mask_id(column: Column | str) -> Column:
    """Hash an id unless it is already hashed, so that masking is idempotent."""
    id_col = F.col(column) if isinstance(column, str) else column
    return F.when(is_hashed(id_col), id_col).otherwise(_short_hash(column))


def deterministic_uuid(content: Column) -> Column:
    """Derive a deterministic UUID from `content`.

    Uses UUID version 8, so it cannot collide with the random version 4 UUIDs generated by clients.
    """
    return F.regexp_replace(
        F.sha2(content, 256), r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
