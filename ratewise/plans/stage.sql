-- Stage: per (rate_date, char_code) the valid upsert with the highest seq (DuckDB).
stage AS (
    SELECT rate_date, num_code, char_code, nominal, name, value, load_dttm, seq
    FROM valid_upserts
    QUALIFY row_number() OVER (PARTITION BY rate_date, char_code ORDER BY seq DESC) = 1
),
landing AS (
    SELECT rate_date, num_code, char_code, nominal, name, value, load_dttm FROM stage
)
