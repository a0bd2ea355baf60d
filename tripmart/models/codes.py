"""Documented reference codes for trip records and the zone lookup table."""

# Meter providers.
VENDORS = ("1", "2")

# Payment codes and their labels.
PAYMENT_TYPES = {
    "1": "Credit card",
    "2": "Cash",
    "3": "No charge",
    "4": "Dispute",
    "5": "Unknown",
    "6": "Voided trip",
}
CARD = "1"
CASH = "2"

# Rate codes and their labels.
RATE_CODES = {
    "1": "Standard rate",
    "2": "JFK",
    "3": "Newark",
    "4": "Nassau or Westchester",
    "5": "Negotiated fare",
    "6": "Group ride",
}
STANDARD_RATE = "1"

# Valid boroughs for a zone.
BOROUGHS = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR")

# Airport zone names.
AIRPORT_ZONES = ("JFK Airport", "LaGuardia Airport", "Newark Airport")
