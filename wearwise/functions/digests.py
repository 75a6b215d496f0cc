"""Table fingerprints and string hashes."""

import hashlib
from collections.abc import Sequence

from wearwise.functions.sql import literal, total

SHA256_PATTERN = "[0-9a-f]{64}"

# Sums of 22-bit digits fit in 64 bits for up to two trillion rows.
_DIGIT_BITS = 22


def _exact_sum(value: str) -> str:
    """Build an exact sum of 64-bit integers, adding 22-bit digits to avoid per-row decimals."""
    mask = 2**_DIGIT_BITS - 1
    low, middle, high = (
        f"shiftright({value}, {index * _DIGIT_BITS})" for index in range(3)
    )
    return " + ".join(
        f"CAST({total(digit)} AS DECIMAL(19, 0)) * {2 ** (index * _DIGIT_BITS)}BD"
        for index, digit in enumerate([f"{low} & {mask}", f"{middle} & {mask}", high])
    )


def fingerprint(columns: Sequence[str], where: str = "true") -> str:
    """Build an aggregate that hashes the multiset of rows matching ``where`` into 64 hex digits.

    Two 64-bit hashes per row are summed exactly, so partial sums merge in any order and rows need
    no sort or shuffle. Suitable for equality checks and change detection, but not secure against
    deliberate collisions.
    """
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    hash_inputs = ", ".join(f"isnull({column}), {column}" for column in columns)
    hashes = (f"if({where}, xxhash64({salt}, {hash_inputs}), 0)" for salt in (1, 2))
    sums = map(_exact_sum, hashes)
    parts = ", ".join(f"string({part})" for part in [f"count_if({where})", *sums])
    return f"sha2(concat_ws(':', {literal(','.join(columns))}, {parts}), 256)"


def text_sha256(text: str) -> str:
    """Return the SHA-256 hex digest of a small string, matching Spark's ``sha2``."""
    return hashlib.sha256(text.encode()).hexdigest()
