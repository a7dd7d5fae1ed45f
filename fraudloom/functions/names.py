"""Normalized keys for the merchant and location names reported by payment terminals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudloom import schemas


def normalized_merchant_key() -> Column:
    """Return ``merchant_name`` trimmed and lowercased, or null if the result is empty."""
    return F.nullif(F.lower(F.trim("merchant_name")), F.lit(""))


def normalized_location_key() -> Column:
    """Return a city and country struct that ignores case, extra whitespace and Unicode form in comparisons."""
    normalized = {
        name: F.trim(F.regexp_replace(name, r"(?U)\s+", " "))
        for name in schemas.LOCATION_COLUMNS
    }
    return F.struct(
        *(
            F.collate(value, "UNICODE_CI").alias(name)
            for name, value in normalized.items()
        )
    )
