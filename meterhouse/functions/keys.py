"""Surrogate keys."""


def surrogate_key(*columns: str) -> str:
    """Build a null-safe, 32-character hex key that depends only on the columns' values and types.

    The key concatenates two differently seeded 64-bit hashes of the binary values. This is much cheaper than
    a digest of their string form, and is independent of how each Java version formats doubles. `xxhash64` skips
    nulls, so each value is hashed with a null flag to keep (1, null) from colliding with (null, 1).
    """
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    hex_hashes = ", ".join(
        f"lpad(hex(xxhash64({seed}, {hash_inputs})), 16, '0')" for seed in (1, 2)
    )
    return f"lower(concat({hex_hashes}))"
