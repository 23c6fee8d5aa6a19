SELECT * FROM gen_readings
WHERE CAST(settlementDate AS DATE) BETWEEN (SELECT CAST(min(settlementDate) AS DATE) FROM gen_readings)
                                     AND (SELECT CAST(max(settlementDate) AS DATE) FROM gen_readings)
