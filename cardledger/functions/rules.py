"""Fixed word lists and patterns of the statement layout the parser reads.

These values decide which lines become ledger rows and how they are labelled,
so they are stated here once, in their natural order.
"""

from __future__ import annotations

# Issuer stamped on every parsed row: the one statement layout the parser reads.
PARSER_ISSUER = "CIBC"

# Month abbreviations a ledger line must contain somewhere (case-sensitive).
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# English month names accepted as a date's month token, in any letter case.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
# Extra spelling accepted for September.
MONTH_EXTRA_SPELLINGS = {"sept": 9}

# Section markers: substrings (case-sensitive), checked in this order.
SECTION_PAYMENTS_MARKER = "Your payments"
SECTION_CHARGES_MARKER = "Your new charges and credits"
SECTION_CLOSING_MARKERS = ["Important Notice", "Spend Report", "Prepared for:", "Trademark"]

# Payment wordings; a description containing any of them (upper-cased) is a payment.
PAYMENT_WORDS = ["PAYMENT", "E-PMT"]

# Category override rules: keyword (upper-case substring) then category, first match wins.
CATEGORY_RULES = [
    ("DENTAL", "Health"),
    ("DENTIST", "Health"),
    ("PHARMACY", "Health"),
    ("UBER EATS", "Restaurants"),
    ("PIZZA", "Restaurants"),
    ("STARBUCKS", "Restaurants"),
    ("TIM HORTONS", "Restaurants"),
    ("LOBLAW", "Grocery"),
    ("WALMART", "Grocery"),
    ("COSTCO", "Grocery"),
    ("NETFLIX", "Subscriptions"),
    ("SPOTIFY", "Subscriptions"),
]

# Issuer detection, first match wins, on upper-cased text:
# (issuer, substrings, whole words).
ISSUER_RULES = [
    ("CIBC", ["CIBC"], []),
    ("RBC", [], ["ROYAL BANK", "RBC"]),
    ("SCOTIA", ["SCOTIA"], []),
    ("TD", ["TORONTO-DOMINION"], ["TD"]),
    ("BMO", ["BANK OF MONTREAL", "BMO"], []),
]
UNKNOWN_ISSUER = "UNKNOWN"

# Signed amount at the end of a line: optional '-', optional '$', a digit,
# digits or commas, an optional '.', up to two digits.
AMOUNT_AT_END = r"(-?\$?[0-9][0-9,]*\.?[0-9]{0,2})$"

# A printed category is one token of ASCII letters and hyphens.
PRINTED_CATEGORY = r"^[A-Za-z-]+$"

# Default category and description given to ledger frames that lack the column.
DEFAULT_CATEGORY = "Uncategorized"
DEFAULT_DESCRIPTION = ""

# Prefix lengths of the two merchant keys.
TOP_MERCHANT_KEY_CHARS = 80
MODEL_MERCHANT_KEY_CHARS = 30
