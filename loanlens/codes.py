"""Standard codes for the loan book's categorical columns."""

# Ratings are ordered from best to worst.
RATINGS = ("AAA", "AA", "A", "BBB", "BB", "B", "CCC", "D")
LOAN_TYPES = ("TERM_LOAN", "REVOLVING", "TRADE_FINANCE", "MORTGAGE", "OVERDRAFT")
REGIONS = ("APAC", "EMEA", "AMERICAS", "SOUTH_ASIA")
STATUSES = ("ACTIVE", "WATCHLIST", "DEFAULTED", "REPAID")
SECTORS = (
    "FINANCIAL",
    "ENERGY",
    "TECHNOLOGY",
    "REAL_ESTATE",
    "HEALTHCARE",
    "MANUFACTURING",
    "RETAIL",
    "TELECOM",
)
CURRENCIES = ("USD", "GBP", "EUR", "SGD", "INR", "AUD", "JPY", "HKD")

# Statuses of a loan that has neither defaulted nor been repaid.
OPEN_STATUSES = ("ACTIVE", "WATCHLIST")

STANDARD_CODES = {
    "loan_type": LOAN_TYPES,
    "risk_rating": RATINGS,
    "region": REGIONS,
    "status": STATUSES,
    "sector": SECTORS,
    "currency": CURRENCIES,
}
