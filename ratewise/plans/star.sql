-- Star schema over landing: dimensions extended from the earlier run's tables, then the fact (DuckDB).
code_summary AS (
    SELECT char_code, num_code, nominal, name, first_date, last_date, quotes
    FROM (
        SELECT char_code, num_code, nominal, name,
               min(rate_date) OVER (PARTITION BY char_code) AS first_date,
               max(rate_date) OVER (PARTITION BY char_code) AS last_date,
               count(*) OVER (PARTITION BY char_code) AS quotes,
               row_number() OVER (PARTITION BY char_code ORDER BY rate_date DESC) AS rn
        FROM landing)
    WHERE rn = 1
),
new_codes AS (
    SELECT s.char_code,
           (SELECT coalesce(max(currency_key), 0) FROM currency_dim)
             + row_number() OVER (ORDER BY s.char_code) AS currency_key,
           s.num_code, s.nominal, s.name, s.first_date AS valid_from
    FROM code_summary s
    WHERE s.char_code NOT IN (SELECT char_code FROM currency_dim)
),
dim_currency AS (
    SELECT d.currency_key, d.char_code,
           CASE WHEN s.char_code IS NULL THEN d.num_code ELSE s.num_code END AS num_code,
           CASE WHEN s.char_code IS NULL THEN d.nominal ELSE s.nominal END AS nominal,
           CASE WHEN s.char_code IS NULL THEN d.name ELSE s.name END AS name,
           d.is_active, d.valid_from, d.valid_to
    FROM currency_dim d LEFT JOIN code_summary s ON s.char_code = d.char_code
    UNION ALL
    SELECT currency_key, char_code, num_code, nominal, name, true, valid_from, CAST(NULL AS DATE)
    FROM new_codes
),
new_days AS (
    SELECT DISTINCT rate_date AS full_date FROM landing
    WHERE rate_date NOT IN (SELECT full_date FROM calendar_days)
),
dim_date AS (
    SELECT date_key, full_date, "year", quarter, "month", month_name, "day", day_of_week, day_name, is_weekend
    FROM calendar_days
    UNION ALL
    SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER),
           full_date, CAST(year(full_date) AS INTEGER), CAST(quarter(full_date) AS INTEGER),
           CAST(month(full_date) AS INTEGER), monthname(full_date), CAST(day(full_date) AS INTEGER),
           CAST(isodow(full_date) AS INTEGER), dayname(full_date), isodow(full_date) IN (6, 7)
    FROM new_days
),
fact AS (
    SELECT CAST(year(l.rate_date) * 10000 + month(l.rate_date) * 100 + day(l.rate_date) AS INTEGER) AS date_key,
           c.currency_key, CAST(l.value AS DECIMAL(18, 4)) AS rate_value, l.load_dttm
    FROM landing l JOIN dim_currency c ON c.char_code = l.char_code
)
