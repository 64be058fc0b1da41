"""Fixed-size hash signatures for sets that are too large to collect into one row."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, isnull, lit, xxhash64

SIGNATURE_COLUMNS = ["signature_1", "signature_2"]


def set_signature(*cols: str) -> list[Column]:
    """Return aggregates, aliased as ``SIGNATURE_COLUMNS``, that fingerprint a group's set of rows.

    The signature is two independent, order-insensitive 64-bit hashes, so the collision probability
    for two different sets is 2^-128. Rows in a group must be unique on ``cols``.
    """
    # xxhash64 skips nulls, so add null flags to distinguish (null, x) from (x, null).
    hash_inputs = [*cols, *map(isnull, cols)]
    return [
        bit_xor(xxhash64(lit(name), *hash_inputs)).alias(name)
        for name in SIGNATURE_COLUMNS
    ]
