-- Mart (DuckDB): landing quotes are paired with the quote before them, and then labelled from the dimension.
-- DuckDB divides decimals as doubles, so the ratio is worked out in whole ten-thousandths of a rouble.
quote_pairs AS (
    SELECT quote.char_code, quote.rate_date, quote.load_dttm,
           CAST(quote.value AS DECIMAL(18, 4)) AS rate_value, CAST(earlier.value AS DECIMAL(18, 4)) AS rate_prev
    FROM landing quote ASOF LEFT JOIN landing earlier
      ON earlier.char_code = quote.char_code AND earlier.rate_date < quote.rate_date
),
moves AS (
    SELECT *, rate_value - rate_prev AS moved,
           CAST(abs(rate_value - rate_prev) * 10000 AS HUGEINT) AS moved_units,
           CAST(abs(rate_prev) * 10000 AS HUGEINT) AS prev_units
    FROM quote_pairs
),
mart AS (
    SELECT CAST(strftime(rate_date, '%Y%m%d') AS INTEGER) AS date_key, rate_date AS full_date, char_code,
           label.name AS currency_name, label.nominal, rate_value, rate_prev,
           CAST(moved AS DECIMAL(18, 4)) AS rate_change_abs,
           CASE WHEN prev_units > 0 THEN
               CAST(sign(moved) * sign(rate_prev) * ((moved_units * 2000000 + prev_units) // (prev_units * 2)) AS DECIMAL(18, 0))
               * CAST(0.000001 AS DECIMAL(7, 6)) END::DECIMAL(18, 6) AS rate_change_pct,
           load_dttm
    FROM moves JOIN dim_currency label USING (char_code)
)
