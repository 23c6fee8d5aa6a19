"""Domain constants. Functions take these as parameter defaults so callers can override them."""

# The live wholesale index provider; the other provider in the feed reports zeros.
LIVE_PROVIDER = "APXMIDP"
RETIRED_PROVIDER = "N2EXMIDP"

# A load factor above this ratio of output to running capacity is withheld (set to NULL).
LOAD_FACTOR_LIMIT = 1.5

# Settlement periods fetched per day. Clock-change days have 46 or 50; the marts accept any period.
PERIODS_PER_DAY = 48

# Trailing window of dates re-pulled by the scheduled refresh.
LOOKBACK_DAYS = 25

# Fuel classes given to units whose register row has no fuel type.
INTERCONNECTOR_CLASS = "INTERCONNECTOR"
TRADING_CLASS = "TRADING/AGGREGATOR"

# Fragments of an operator name, matched in any letter case, that mark an interconnector.
INTERCONNECTOR_NAME_PATTERNS = ("market coupling", "interconnector")

# Fuel classes that are not physical plant; codes starting with the prefix are not either.
NON_PHYSICAL_CLASSES = ("TRADING/AGGREGATOR", "UNCLASSIFIED", "INTERCONNECTOR")
NON_PHYSICAL_PREFIX = "INT"

# Columns kept as text when published to (or read back from) a sheet; all others are numbers.
PUBLISHED_TEXT_COLUMNS = (
    "settlement_date",
    "lead_party_name",
    "lead_party_id",
    "fuel_type",
    "is_physical_generator",
    "status",
)

# Upsert keys of the two published histories.
OPERATOR_DAILY_KEYS = ("settlement_date", "lead_party_name")
FUEL_MIX_KEYS = ("settlement_date", "settlement_period", "lead_party_name", "fuel_type")

# Dataset codes of the landed API responses.
READINGS_DATASET = "B1610"
PRICES_DATASET = "MID"
REGISTER_DATASET = "BMUNITS"

# Declared ranges of the quality checks: (table, column, min, max), bounds inclusive.
DECLARED_RANGES = (
    ("stg_mid", "price_gbp_per_mwh", -200.0, 5000.0),
    ("mart_operator_period", "load_factor", 0.0, 1.5),
    ("mart_national_period", "hhi", 0.0, 1.0),
    ("mart_operator_daily", "active_periods", 1.0, 50.0),
)

# Declared not-null columns of the quality checks, per table.
DECLARED_NOT_NULL = (
    ("stg_mid", ("price_gbp_per_mwh",)),
    ("mart_operator_period", ("lead_party_name", "settlement_date", "settlement_period")),
    (
        "mart_fuel_mix",
        ("settlement_date", "settlement_period", "lead_party_name", "fuel_type", "fuel_output_mwh"),
    ),
    ("mart_national_period", ("settlement_date", "settlement_period", "national_output_mwh")),
    ("mart_operator_revenue", ("lead_party_name", "price_gbp_per_mwh", "estimated_revenue_gbp")),
    ("mart_operator_daily", ("settlement_date", "lead_party_name", "daily_output_mwh")),
)

# Declared unique keys of the quality checks, per table.
DECLARED_UNIQUE = (
    ("mart_operator_period", ("settlement_date", "settlement_period", "lead_party_name")),
    (
        "mart_fuel_mix",
        ("settlement_date", "settlement_period", "lead_party_name", "fuel_type", "fuel_output_mwh"),
    ),
    ("mart_national_period", ("settlement_date", "settlement_period")),
    ("mart_operator_revenue", ("settlement_date", "settlement_period", "lead_party_name")),
    ("mart_operator_daily", ("settlement_date", "lead_party_name")),
)

MART_NAMES = (
    "mart_operator_period",
    "mart_fuel_mix",
    "mart_national_period",
    "mart_operator_revenue",
    "mart_operator_daily",
)
