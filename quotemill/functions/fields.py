"""Parsers for free-text fields in quotes and email headers."""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    nullif,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

USA = "United States of America"

# Region names that identify a US headquarters: the fifty states, four territories, and the
# District of Columbia, which is split into two entries, so its full name is treated as a country.
US_REGIONS = (
    "Alabama",
    "Alaska",
    "Arizona",
    "Arkansas",
    "California",
    "Colorado",
    "Connecticut",
    "Delaware",
    "Florida",
    "Georgia",
    "Hawaii",
    "Idaho",
    "Illinois",
    "Indiana",
    "Iowa",
    "Kansas",
    "Kentucky",
    "Louisiana",
    "Maine",
    "Maryland",
    "Massachusetts",
    "Michigan",
    "Minnesota",
    "Mississippi",
    "Missouri",
    "Montana",
    "Nebraska",
    "Nevada",
    "New Hampshire",
    "New Jersey",
    "New Mexico",
    "New York",
    "North Carolina",
    "North Dakota",
    "Ohio",
    "Oklahoma",
    "Oregon",
    "Pennsylvania",
    "Rhode Island",
    "South Carolina",
    "South Dakota",
    "Tennessee",
    "Texas",
    "Utah",
    "Vermont",
    "Virginia",
    "Washington",
    "West Virginia",
    "Wisconsin",
    "Wyoming",
    "American Samoa",
    "Guam",
    "Puerto Rico",
    "Virgin Islands",
    "District ",
    "of Columbia",
)

# Volume suffixes mapped to their base-10 exponents.
VOLUME_UNITS = {"K": 3, "M": 6}
EXTENDED_VOLUME_UNITS = {"K": 3, "M": 6, "B": 9, "T": 12, "": 0}
_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def parse_volume(text: Column, units: Mapping[str, int] = VOLUME_UNITS) -> Column:
    """Parse a volume string such as ``812.4K`` into a share count.

    The suffix is applied as an exponent rather than a multiplier, so ``1.005K`` is exactly 1005.
    Returns null unless the input is an ASCII number with a suffix in ``units`` and fits a double.
    """
    candidates = [
        when(
            text.endswith(suffix),
            concat(left(text, length(text) - len(suffix)), lit(f"E{exponent}")),
        )
        for suffix, exponent in sorted(units.items(), key=lambda unit: -len(unit[0]))
    ]
    is_valid = text.rlike(rf"\A{_NUMBER}(?:{'|'.join(units)})\z")
    volume = when(is_valid, coalesce(*candidates).try_cast("double"))
    return nullif(volume, lit(math.inf))


def has_volume_unit(text: Column) -> Column:
    """Return true if a volume string ends in K or M. Never null."""
    return text.isNotNull() & substring(text, -1, 1).isin(*VOLUME_UNITS)


def is_malformed_volume(text: Column) -> Column:
    """Return true if a volume string ends in K or M but has an invalid numeric part. Never null."""
    return has_volume_unit(text) & ~text.rlike(rf"\A{_NUMBER}.\z")


def is_incomplete_location(location: Column) -> Column:
    """Return true if a location is null or has no state or country part. Never null."""
    return location.isNull() | ~location.contains(", ")


def split_location(
    location: Column, states: Collection[str] = US_REGIONS
) -> list[Column]:
    """Split ``City, State`` or ``City, Country`` into ``hq_city``, ``hq_state``, ``hq_country``."""
    city_and_region = substring_index(location, ", ", 2)
    region = when(location.contains(", "), substring_index(city_and_region, ", ", -1))
    in_usa = region.isin(*states)
    return [
        substring_index(location, ", ", 1).alias("hq_city"),
        when(in_usa, region).alias("hq_state"),
        when(in_usa, USA).otherwise(region).alias("hq_country"),
    ]


def to_member_ticker(symbol: Column) -> Column:
    """Convert a market-cap service symbol (``ABC-B``) to a member-list ticker (``ABC.B``)."""
    return translate(symbol, "-", ".")


def to_cap_service_symbol(ticker: Column) -> Column:
    """Convert a member-list ticker (``ABC.B``) to a market-cap service symbol (``ABC-B``)."""
    return translate(ticker, ".", "-")


def extract_email_address(entry: Column) -> Column:
    """Extract the email address from ``address`` or ``Name <address>``; null if there is none."""
    tail = substring_index(entry, "<", -1)
    is_bracketed = entry.contains("<") & tail.contains(">")
    address = when(is_bracketed, substring_index(tail, ">", 1)).otherwise(entry)
    return nullif(trim(address), lit(""))
