"""Fixed-size content fingerprints for groups that are too large to collect and compare."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fifteen hex digits fit in a non-negative BIGINT, and four such words use 240 bits of a digest.
HEX_DIGITS_PER_WORD = 15
DIGEST_WORD_COUNT = 4


def row_digest(*columns: Column | str) -> Column:
    """Hash a row's full values with SHA-256, distinguishing null, NaN, all strings and column boundaries."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def multiset_fingerprint(digest: Column) -> Column:
    """Aggregate row digests into an order-independent fingerprint that accounts for duplicate rows.

    The digests are summed word by word, which allows partial aggregation before the shuffle.
    """
    words = (
        F.conv(
            F.substring(digest, 1 + i * HEX_DIGITS_PER_WORD, HEX_DIGITS_PER_WORD),
            16,
            10,
        )
        for i in range(DIGEST_WORD_COUNT)
    )
    return F.concat_ws(
        ":", *(F.sum(word.cast("long").cast("decimal(28,0)")) for word in words)
    )
