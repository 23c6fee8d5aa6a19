"""Explicit schemas of the raw tables, so scans never infer types."""

from pyspark.sql import types as T

S, L, I, D, TS, DT = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
)


def _struct(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


# Fields of one readings record in a landed body, in raw-table order.
READING_FIELDS = (
    ("settlementDate", S),
    ("settlementPeriod", L),
    ("bmUnit", S),
    ("nationalGridBmUnitId", S),
    ("quantity", S),
    ("psrType", S),
    ("halfHourEndTime", S),
)
PRICE_FIELDS = (
    ("settlementDate", S),
    ("settlementPeriod", L),
    ("dataProvider", S),
    ("price", S),
    ("volume", S),
    ("startTime", S),
)
UNIT_FIELDS = (
    ("elexonBmUnit", S),
    ("nationalGridBmUnit", S),
    ("leadPartyName", S),
    ("leadPartyId", S),
    ("fuelType", S),
    ("bmUnitType", S),
    ("generationCapacity", S),
    ("demandCapacity", S),
    ("interconnectorId", S),
)

GEN_READINGS = _struct(*READING_FIELDS, ("ingested_at", TS))
MARKET_PRICES = _struct(*PRICE_FIELDS, ("ingested_at", TS))
UNIT_REGISTER = _struct(*UNIT_FIELDS, ("productionOrConsumptionFlag", S), ("ingested_at", TS))
API_RESPONSES = _struct(
    ("response_id", L),
    ("dataset", S),
    ("request_date", DT),
    ("request_period", I),
    ("page", I),
    ("received_at", TS),
    ("body", S),
)
REFRESH_RESPONSES = _struct(
    ("response_id", L), ("run_date", DT), *[(f.name, f.dataType) for f in API_RESPONSES.fields[1:]]
)
DAILY_HISTORY = _struct(
    *[
        (c, S)
        for c in (
            "settlement_date",
            "lead_party_name",
            "lead_party_id",
            "daily_output_mwh",
            "peak_active_units",
            "peak_capacity_mw",
            "avg_load_factor",
            "peak_load_factor",
            "active_periods",
            "daily_revenue_gbp",
            "avg_price_achieved",
            "is_physical_generator",
            "capacity_note",
        )
    ]
)
FUEL_MIX_HISTORY = _struct(
    *[
        (c, S)
        for c in (
            "settlement_date",
            "settlement_period",
            "lead_party_name",
            "fuel_type",
            "fuel_output_mwh",
            "active_units",
        )
    ]
)

# Bronze layouts written by ingestion: the raw columns plus the partition date.
BRONZE_READINGS = _struct(*READING_FIELDS, ("ingested_at", TS), ("settlement_date", DT))
BRONZE_PRICES = _struct(*PRICE_FIELDS, ("ingested_at", TS), ("settlement_date", DT))
BRONZE_UNITS = _struct(*UNIT_FIELDS, ("ingested_at", TS))

RAW_TABLES = {
    "gen_readings": GEN_READINGS,
    "market_prices": MARKET_PRICES,
    "unit_register": UNIT_REGISTER,
    "api_responses": API_RESPONSES,
    "refresh_responses": REFRESH_RESPONSES,
    "daily_history": DAILY_HISTORY,
    "fuel_mix_history": FUEL_MIX_HISTORY,
}
