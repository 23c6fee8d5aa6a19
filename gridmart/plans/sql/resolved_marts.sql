-- Shared CTEs of the reference SQL: staging, latest versions, attribution and the five marts,
-- written directly from the rules in the docstrings, over views named after the raw tables.
stg_readings AS (
    SELECT CAST(settlementDate AS DATE) AS settlement_date,
           CAST(settlementPeriod AS INTEGER) AS settlement_period,
           bmUnit AS bm_unit,
           nationalGridBmUnitId AS national_grid_bm_unit,
           CAST(quantity AS DOUBLE) AS quantity_mwh,
           psrType AS psr_type,
           halfHourEndTime AS half_hour_end_time,
           ingested_at
    FROM gen_readings
),
ranked_readings AS (
    SELECT *, row_number() OVER (
        PARTITION BY settlement_date, settlement_period, bm_unit
        ORDER BY ingested_at DESC, quantity_mwh DESC NULLS LAST,
                 national_grid_bm_unit DESC NULLS LAST, psr_type DESC NULLS LAST,
                 half_hour_end_time DESC NULLS LAST) AS rn
    FROM stg_readings
),
latest_readings AS (
    SELECT settlement_date, settlement_period, bm_unit, national_grid_bm_unit, quantity_mwh,
           psr_type, half_hour_end_time, ingested_at
    FROM ranked_readings WHERE rn = 1
),
stg_units AS (
    SELECT elexonBmUnit AS elexon_bm_unit,
           nationalGridBmUnit AS national_grid_bm_unit,
           leadPartyName AS lead_party_name,
           leadPartyId AS lead_party_id,
           fuelType AS fuel_type,
           bmUnitType AS bm_unit_type,
           CAST(generationCapacity AS DOUBLE) AS generation_capacity,
           CAST(demandCapacity AS DOUBLE) AS demand_capacity,
           interconnectorId AS interconnector_id,
           ingested_at
    FROM unit_register
    WHERE elexonBmUnit IS NOT NULL
),
ranked_units AS (
    SELECT *, row_number() OVER (
        PARTITION BY elexon_bm_unit
        ORDER BY ingested_at DESC, lead_party_name DESC NULLS LAST, lead_party_id DESC NULLS LAST,
                 fuel_type DESC NULLS LAST, bm_unit_type DESC NULLS LAST,
                 generation_capacity DESC NULLS LAST, demand_capacity DESC NULLS LAST,
                 national_grid_bm_unit DESC NULLS LAST, interconnector_id DESC NULLS LAST) AS rn
    FROM stg_units
),
latest_units AS (
    SELECT elexon_bm_unit, national_grid_bm_unit, lead_party_name, lead_party_id, fuel_type,
           bm_unit_type, generation_capacity, demand_capacity, interconnector_id, ingested_at
    FROM ranked_units WHERE rn = 1
),
stg_prices AS (
    SELECT CAST(settlementDate AS DATE) AS settlement_date,
           CAST(settlementPeriod AS INTEGER) AS settlement_period,
           dataProvider AS data_provider,
           CAST(price AS DOUBLE) AS price_gbp_per_mwh,
           CAST(volume AS DOUBLE) AS traded_volume_mwh,
           ingested_at
    FROM market_prices
    WHERE dataProvider = 'APXMIDP'
),
attributed AS (
    SELECT r.settlement_date, r.settlement_period, r.bm_unit, r.national_grid_bm_unit,
           r.quantity_mwh, r.half_hour_end_time, u.lead_party_name, u.lead_party_id,
           u.fuel_type, u.bm_unit_type, u.generation_capacity, u.interconnector_id,
           r.ingested_at
    FROM latest_readings r
    JOIN latest_units u ON r.bm_unit = u.elexon_bm_unit
),
generating AS (
    SELECT * FROM attributed WHERE quantity_mwh > 0
),
classified AS (
    SELECT *,
           COALESCE(fuel_type,
                    CASE WHEN lead_party_name ILIKE '%market coupling%'
                           OR lead_party_name ILIKE '%interconnector%'
                         THEN 'INTERCONNECTOR' ELSE 'TRADING/AGGREGATOR' END) AS fuel_class
    FROM generating
),
operator_period AS (
    SELECT settlement_date, settlement_period, lead_party_name, lead_party_id,
           sum(quantity_mwh) AS total_output_mwh,
           sum(quantity_mwh) * 2 AS total_output_mw,
           CAST(count(DISTINCT bm_unit) AS BIGINT) AS active_units,
           sum(generation_capacity) AS running_capacity_mw,
           CASE WHEN sum(generation_capacity) > 0
                 AND sum(quantity_mwh) * 2 / sum(generation_capacity) <= 1.5
                THEN sum(quantity_mwh) * 2 / sum(generation_capacity) END AS load_factor
    FROM generating
    GROUP BY settlement_date, settlement_period, lead_party_name, lead_party_id
),
fuel_mix AS (
    SELECT settlement_date, settlement_period, lead_party_name, fuel_class AS fuel_type,
           sum(quantity_mwh) AS fuel_output_mwh,
           CAST(count(DISTINCT bm_unit) AS BIGINT) AS active_units
    FROM classified
    GROUP BY settlement_date, settlement_period, lead_party_name, fuel_class
),
period_totals AS (
    SELECT settlement_date, settlement_period,
           sum(total_output_mwh) AS national_output_mwh,
           CAST(count(DISTINCT lead_party_name) AS BIGINT) AS active_operators
    FROM operator_period
    WHERE settlement_date IS NOT NULL AND settlement_period IS NOT NULL
    GROUP BY settlement_date, settlement_period
    HAVING sum(total_output_mwh) > 0
),
national_period AS (
    SELECT t.settlement_date, t.settlement_period, t.national_output_mwh, t.active_operators,
           sum(power(o.total_output_mwh / t.national_output_mwh, 2)) AS hhi
    FROM operator_period o
    JOIN period_totals t
      ON o.settlement_date = t.settlement_date AND o.settlement_period = t.settlement_period
    GROUP BY t.settlement_date, t.settlement_period, t.national_output_mwh, t.active_operators
),
operator_revenue AS (
    SELECT o.settlement_date, o.settlement_period, o.lead_party_name, o.total_output_mwh,
           p.price_gbp_per_mwh, o.total_output_mwh * p.price_gbp_per_mwh AS estimated_revenue_gbp
    FROM operator_period o
    JOIN stg_prices p
      ON o.settlement_date = p.settlement_date AND o.settlement_period = p.settlement_period
),
daily_rollup AS (
    SELECT settlement_date, lead_party_name, lead_party_id,
           sum(total_output_mwh) AS daily_output_mwh,
           max(active_units) AS peak_active_units,
           max(running_capacity_mw) AS peak_capacity_mw,
           avg(load_factor) AS avg_load_factor,
           max(load_factor) AS peak_load_factor,
           CAST(count(*) AS BIGINT) AS active_periods
    FROM operator_period
    GROUP BY settlement_date, lead_party_name, lead_party_id
),
daily_value AS (
    SELECT settlement_date, lead_party_name, sum(estimated_revenue_gbp) AS daily_revenue_gbp
    FROM operator_revenue
    GROUP BY settlement_date, lead_party_name
),
physical_flag AS (
    SELECT lead_party_name,
           CAST(max(CASE WHEN fuel_type NOT IN ('TRADING/AGGREGATOR', 'UNCLASSIFIED', 'INTERCONNECTOR')
                          AND fuel_type NOT LIKE 'INT%' THEN 1 ELSE 0 END) AS INTEGER)
               AS is_physical_generator
    FROM fuel_mix
    GROUP BY lead_party_name
),
operator_daily AS (
    SELECT d.settlement_date, d.lead_party_name, d.lead_party_id, d.daily_output_mwh,
           d.peak_active_units, d.peak_capacity_mw, d.avg_load_factor, d.peak_load_factor,
           d.active_periods, v.daily_revenue_gbp,
           CASE WHEN d.daily_output_mwh > 0 THEN v.daily_revenue_gbp / d.daily_output_mwh END
               AS avg_price_achieved,
           CAST(COALESCE(f.is_physical_generator, 0) AS INTEGER) AS is_physical_generator
    FROM daily_rollup d
    LEFT JOIN daily_value v
      ON d.settlement_date = v.settlement_date AND d.lead_party_name = v.lead_party_name
    LEFT JOIN physical_flag f ON d.lead_party_name = f.lead_party_name
)
