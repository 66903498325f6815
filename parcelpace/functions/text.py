"""String expressions for deriving area names from sector codes and formatting text."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sector code assigned to cancelled parcels.
CANCELLED_CODE = "취소"


def extract_area(sector_code: Column | str) -> Column:
    """Remove ASCII digits from a sector code, preserving case and whitespace."""
    return F.translate(sector_code, digits, "")


def to_dispatch_format(area: Column | str) -> Column:
    """Remove underscores from an area name to match the dispatch format."""
    return F.translate(area, "_", "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def format_decimal(number: Column | str, decimals: int = 0) -> Column:
    """Round to ``decimals`` places (half away from zero) and format without trailing zeros."""
    rounded = F.round(number, decimals)
    padded = F.format_string(f"%.{max(decimals, 1)}f", rounded)
    return F.when(rounded.isNotNull(), F.regexp_replace(padded, r"\.?0+\z", ""))
