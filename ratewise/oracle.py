"""DuckDB SQL stating the expected result of queries, for testing.

Each statement runs over views named after the input tables (``rate_docs``,
``rate_feed``, ``alert_log``, ``currency_dim``, ``calendar_days``).  The
shared building blocks are SQL files beside the code they restate:
``sources/feed_events.sql`` (feed decoding), ``plans/stage.sql`` (stage and
landing), ``plans/star.sql`` (dimensions and fact) and ``plans/mart.sql``.
Queries over XML documents have no statement here: DuckDB cannot parse XML,
so their tests compare with a plain-Python reading of the documents.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_BLOCKS = ("sources/feed_events.sql", "plans/stage.sql", "plans/star.sql", "plans/mart.sql")

_DATE_KEY = "CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"
_ALERT_TIME = "TIMESTAMPTZ '2027-01-02 07:00:00+00'"
_WATCHLIST = "('USD', 'EUR', 'CNY')"


def _message(ratio_text: str) -> str:
    return ("'Курс ' || char_code || ' изменился на ' || " + ratio_text
            + " || '% (' || CAST(rate_change_abs AS VARCHAR) || ' руб.) за день ' || strftime(full_date, '%Y-%m-%d')")


def _alerts(hits: str, order: str, ratio_text: str) -> str:
    return f"""
, hits AS ({hits})
SELECT (SELECT coalesce(max(alert_id), 0) FROM alert_log) + row_number() OVER (ORDER BY {order}) AS alert_id,
       {_ALERT_TIME} AS alert_dttm, full_date, char_code, rate_value, rate_prev, rate_change_abs,
       CAST(rate_change_pct AS DECIMAL(18, 4)) AS rate_change_pct, 'DAILY_FX_MOVE_2PCT' AS rule_name,
       {_message(ratio_text)} AS rule_details, 'spark' AS source_system, {_ALERT_TIME} AS load_dttm
FROM hits"""


_RATIO_AS_WRITTEN = "CAST(rate_change_pct AS VARCHAR)"
_RATIO_AS_PERCENT = "CAST(CAST(rate_change_pct * 100 AS DECIMAL(18, 4)) AS VARCHAR)"
_LATEST_DAY = "full_date = (SELECT max(full_date) FROM mart)"
_REPORT = "full_date, char_code, nominal, rate_value, rate_prev, rate_change_abs, rate_change_pct"

# Differences and ratios of two tables of quotes, before and after a moment; their ratio to six decimals.
_RATIO = """CASE WHEN {prev} <> 0 THEN CAST(sign({rate} - {prev}) * sign({prev})
    * ((CAST(abs({rate} - {prev}) * 10000 AS HUGEINT) * 2000000 + CAST(abs({prev}) * 10000 AS HUGEINT))
       // CAST(abs({prev}) * 20000 AS HUGEINT)) AS DECIMAL(18, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) END"""
_USABLE = """
, usable AS (SELECT *, CAST(value AS DOUBLE) / nominal AS rate FROM landing WHERE value <> 0 AND nominal <> 0)"""

# Final statements, each preceded by the shared blocks.
FINAL_SELECTS = {
    "replicate_feed_to_stage": "SELECT * FROM stage",
    "replicate_feed_with_restart": "SELECT * FROM stage",
    "stage_as_of": """
SELECT rate_date, num_code, char_code, nominal, name, value, load_dttm, seq FROM valid_upserts
WHERE broker_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY rate_date, char_code ORDER BY seq DESC) = 1""",
    "load_landing": "SELECT * FROM landing",
    "decode_change_events": """
SELECT "partition", "offset", broker_ts, op, seq, rate_date, num_code, char_code, nominal, name, value, load_dttm
FROM typed_events QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY seq) = 1""",
    "feed_schema_violations": """
SELECT "partition", "offset", seq, key_code AS char_code, reason FROM typed_events
WHERE has_after AND reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY seq) = 1""",
    "captured_source_state": """
SELECT rate_date, num_code, char_code, nominal, name, value, load_dttm, seq FROM (
    SELECT * FROM typed_events
    WHERE (has_after AND reason IS NULL) OR (NOT has_after AND op = 'd')
    QUALIFY row_number() OVER (PARTITION BY key_date, key_code ORDER BY seq DESC) = 1)
WHERE has_after""",
    "ignored_deletes": """
, last_event AS (
    SELECT key_date, key_code, seq, op FROM typed_events
    QUALIFY row_number() OVER (PARTITION BY key_date, key_code ORDER BY seq DESC) = 1)
SELECT l.key_date AS rate_date, l.key_code AS char_code, l.seq AS delete_seq,
       s.seq AS kept_seq, s.value AS kept_value
FROM last_event l JOIN stage s ON s.rate_date = l.key_date AND s.char_code = l.key_code
WHERE l.op = 'd'""",
    "late_feed_events": """
, ev AS (SELECT * FROM valid_upserts QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY seq) = 1),
versions AS (SELECT DISTINCT rate_date, char_code, seq, value FROM valid_upserts),
prev AS (SELECT rate_date, char_code, seq,
                lag(value) OVER (PARTITION BY rate_date, char_code ORDER BY seq) AS prev_value FROM versions)
SELECT ev."partition", ev."offset", ev.seq, ev.rate_date, ev.char_code,
       CAST(datediff('day', ev.rate_date, CAST(timezone('UTC', ev.broker_ts) AS DATE)) AS INTEGER) AS days_late,
       coalesce(p.prev_value <> ev.value, false) AS changes_value
FROM ev LEFT JOIN prev p ON p.rate_date = ev.rate_date AND p.char_code = ev.char_code AND p.seq = ev.seq
WHERE datediff('day', ev.rate_date, CAST(timezone('UTC', ev.broker_ts) AS DATE)) >= 30""",
    "first_seen_dates": "SELECT char_code, first_date, last_date, quotes FROM code_summary",
    "currency_quote_coverage": """
SELECT char_code, first_date, last_date, quotes,
       CAST(datediff('day', first_date, last_date) + 1 AS BIGINT) AS span_days,
       CAST(datediff('day', first_date, last_date) + 1 - quotes AS BIGINT) AS missing_days
FROM code_summary""",
    "feed_rejects_by_month": """
SELECT CAST(date_trunc('month', key_date) AS DATE) AS month_start, reason, count(*) AS records
FROM (SELECT * FROM typed_events WHERE has_after AND reason IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY seq) = 1)
GROUP BY 1, 2""",
    "currency_attribute_versions": """
SELECT char_code, num_code, nominal, name, min(rate_date) AS first_date, max(rate_date) AS last_date,
       count(*) AS days
FROM landing GROUP BY char_code, num_code, nominal, name""",
    "nominal_changes": """
SELECT char_code, rate_date, prev_nominal, nominal FROM (
    SELECT char_code, rate_date, nominal,
           lag(nominal) OVER (PARTITION BY char_code ORDER BY rate_date) AS prev_nominal FROM landing)
WHERE prev_nominal IS NOT NULL AND prev_nominal IS DISTINCT FROM nominal""",
    "new_dates": f"SELECT full_date, {_DATE_KEY.format(d='full_date')} AS date_key FROM new_days",
    "new_currencies": "SELECT char_code, currency_key, num_code, nominal, name, valid_from FROM new_codes",
    "currency_attribute_refresh": """
SELECT d.currency_key, d.char_code, d.num_code AS old_num_code, s.num_code AS new_num_code,
       d.nominal AS old_nominal, s.nominal AS new_nominal, d.name AS old_name, s.name AS new_name
FROM currency_dim d JOIN code_summary s ON s.char_code = d.char_code
WHERE d.num_code IS DISTINCT FROM s.num_code OR d.nominal IS DISTINCT FROM s.nominal
   OR d.name IS DISTINCT FROM s.name""",
    "check_fact_foreign_keys": f"""
SELECT l.rate_date, l.char_code, l.dk AS date_key, c.currency_key,
       cd.date_key IS NULL AS missing_date, c.currency_key IS NULL AS missing_currency
FROM (SELECT *, {_DATE_KEY.format(d='rate_date')} AS dk FROM landing) l
LEFT JOIN currency_dim c ON c.char_code = l.char_code
LEFT JOIN (SELECT DISTINCT date_key FROM calendar_days) cd ON cd.date_key = l.dk
WHERE cd.date_key IS NULL OR c.currency_key IS NULL""",
    "build_currency_dimension": "SELECT * FROM dim_currency",
    "reload_after_empty_stage": "SELECT * FROM dim_currency",
    "check_currency_dimension": """
SELECT currency_key, char_code, 'duplicate_key' AS rule FROM dim_currency
WHERE currency_key IN (SELECT currency_key FROM dim_currency GROUP BY 1 HAVING count(*) > 1)
UNION SELECT currency_key, char_code, 'duplicate_code' FROM dim_currency
WHERE char_code IN (SELECT char_code FROM dim_currency GROUP BY 1 HAVING count(*) > 1)
UNION SELECT currency_key, char_code, 'null_code' FROM dim_currency WHERE char_code IS NULL
UNION SELECT currency_key, char_code, 'null_name' FROM dim_currency WHERE name IS NULL
UNION SELECT currency_key, char_code, 'code_too_long' FROM dim_currency WHERE length(char_code) > 10
UNION SELECT currency_key, char_code, 'num_code_too_long' FROM dim_currency WHERE length(num_code) > 10
UNION SELECT currency_key, char_code, 'name_too_long' FROM dim_currency WHERE length(name) > 255""",
    "incremental_dimension_loads": """
SELECT d.currency_key, d.char_code, d.num_code, d.nominal, d.name, d.is_active, d.valid_from, d.valid_to
FROM dim_currency d WHERE d.char_code IN (SELECT char_code FROM currency_dim)
UNION ALL
SELECT (SELECT coalesce(max(currency_key), 0) FROM currency_dim)
         + row_number() OVER (ORDER BY s.first_date, s.char_code),
       s.char_code, s.num_code, s.nominal, s.name, true, s.first_date, CAST(NULL AS DATE)
FROM code_summary s WHERE s.char_code NOT IN (SELECT char_code FROM currency_dim)""",
    "build_date_dimension": "SELECT * FROM dim_date",
    "build_rate_fact": "SELECT * FROM fact",
    "build_wide_rate_fact": f"""
SELECT {_DATE_KEY.format(d='l.rate_date')} AS date_key, CAST(c.currency_key AS INTEGER) AS currency_key,
       l.value AS rate_value, l.nominal, l.load_dttm
FROM landing l JOIN dim_currency c ON c.char_code = l.char_code""",
    "build_fx_mart": "SELECT * FROM mart",
    "nightly_warehouse_refresh": "SELECT * FROM mart",
    "refresh_mart_after_corrections": f"""
, stored AS (
    SELECT rate_date AS full_date, char_code, CAST(value AS DECIMAL(18, 4)) AS rate,
           lag(CAST(value AS DECIMAL(18, 4))) OVER (PARTITION BY char_code ORDER BY rate_date) AS prev
    FROM (SELECT rate_date, char_code, max_by(value, seq) AS value FROM valid_upserts
          WHERE broker_ts < TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY ALL))
SELECT m.full_date, m.char_code,
       CASE WHEN s.rate IS NULL THEN 'new' WHEN s.rate <> m.rate_value THEN 'rate' ELSE 'previous' END AS change,
       s.rate AS old_rate_value, m.rate_value, s.prev AS old_rate_prev, m.rate_prev,
       CAST({_RATIO.format(rate='s.rate', prev='s.prev')} AS DECIMAL(18, 6)) AS old_rate_change_pct, m.rate_change_pct
FROM mart m LEFT JOIN stored s USING (full_date, char_code)
WHERE s.rate IS DISTINCT FROM m.rate_value OR s.prev IS DISTINCT FROM m.rate_prev""",
    "daily_rates_in_force": _USABLE + """
, days AS (
    SELECT char_code, CAST(unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM usable GROUP BY char_code)
SELECT d.char_code, d.day, u.rate_date AS quoted_on, u.nominal, u.value, u.rate AS rate_per_unit
FROM days d ASOF JOIN usable u ON u.char_code = d.char_code AND u.rate_date <= d.day""",
    "monthly_rate_summary": _USABLE + """
SELECT char_code, CAST(date_trunc('month', rate_date) AS DATE) AS month, count(*) AS quotes,
       arg_min(rate, rate_date) AS opening, arg_max(rate, rate_date) AS closing, min(rate) AS lowest,
       max(rate) AS highest, avg(rate) AS average
FROM usable GROUP BY 1, 2""",
    "suspect_rates": _USABLE + """
, moved AS (
    SELECT u.char_code, u.rate_date, u.rate, p.rate AS prev_rate,
           CASE WHEN u.value * p.nominal = p.value * u.nominal THEN 0 ELSE u.rate / p.rate - 1 END AS move
    FROM usable u ASOF JOIN usable p ON p.char_code = u.char_code AND p.rate_date < u.rate_date),
usual AS (SELECT char_code, median(abs(move)) AS usual_move FROM moved GROUP BY char_code)
SELECT char_code, rate_date, 'jump' AS reason, rate, prev_rate, move, usual_move
FROM moved JOIN usual USING (char_code) WHERE abs(move) > 5 * usual_move
UNION ALL
SELECT char_code, rate_date, 'zero', NULL, NULL, NULL, NULL FROM landing WHERE value = 0 OR nominal = 0""",
    "build_currency_history": """
, runs AS (
    SELECT *, row_number() OVER (PARTITION BY char_code ORDER BY rate_date)
              - row_number() OVER (PARTITION BY char_code, num_code, nominal, name ORDER BY rate_date) AS run
    FROM landing),
versions AS (SELECT char_code, num_code, nominal, name, min(rate_date) AS valid_from
             FROM runs GROUP BY char_code, num_code, nominal, name, run)
SELECT row_number() OVER (ORDER BY char_code, valid_from) AS currency_key, char_code, num_code, nominal, name,
       valid_from = max(valid_from) OVER (PARTITION BY char_code) AS is_active, valid_from,
       lead(valid_from) OVER (PARTITION BY char_code ORDER BY valid_from) - 1 AS valid_to
FROM versions""",
    "rate_revision_history": """
, arrived AS (
    SELECT rate_date, char_code, seq, nominal, value, min(broker_ts) AS known_from FROM valid_upserts GROUP BY ALL),
shown AS (
    SELECT * FROM arrived a WHERE NOT EXISTS (
        SELECT 1 FROM arrived b WHERE b.rate_date = a.rate_date AND b.char_code = a.char_code AND b.seq > a.seq
                                  AND b.known_from <= a.known_from)),
starts AS (
    SELECT * FROM shown
    QUALIFY lag((nominal, value)) OVER (PARTITION BY rate_date, char_code ORDER BY seq) IS DISTINCT FROM (nominal, value))
SELECT rate_date, char_code, CAST(row_number() OVER k AS INTEGER) AS revision, known_from,
       lead(known_from) OVER k AS known_to, nominal, value
FROM starts WINDOW k AS (PARTITION BY rate_date, char_code ORDER BY seq)""",
    "recheck_logged_alerts": """
SELECT a.alert_id, a.full_date, a.char_code,
       CASE WHEN m.char_code IS NULL THEN 'no_quote'
            WHEN a.rate_value = m.rate_value AND a.rate_prev IS NOT DISTINCT FROM m.rate_prev THEN 'unchanged'
            ELSE 'restated' END AS status,
       m.rate_value AS current_rate, m.rate_prev AS current_prev, m.rate_change_pct AS current_pct,
       coalesce(abs(m.rate_change_pct) >= 0.02, false) AS still_moves
FROM alert_log a LEFT JOIN mart m ON m.full_date = a.full_date AND m.char_code = a.char_code""",
    "latest_mart_day": "SELECT max(full_date) AS latest_day FROM mart",
    "large_moves_all_currencies": f"SELECT {_REPORT} FROM mart WHERE abs(rate_change_pct) >= 2.0",
    "latest_day_moves_all_currencies":
        f"SELECT {_REPORT} FROM mart WHERE {_LATEST_DAY} AND abs(rate_change_pct) >= 0.02",
    "latest_watchlist_rates": f"""
SELECT char_code, full_date, nominal, rate_value, rate_prev, rate_change_pct FROM mart
WHERE char_code IN {_WATCHLIST}
QUALIFY row_number() OVER (PARTITION BY char_code ORDER BY full_date DESC) = 1""",
    "rates_on_day": f"SELECT {_REPORT} FROM mart WHERE full_date = DATE '2026-06-01'",
    "quote_gaps": """
SELECT char_code, full_date, prev_date, CAST(datediff('day', prev_date, full_date) AS INTEGER) AS gap_days
FROM (SELECT char_code, full_date, lag(full_date) OVER (PARTITION BY char_code ORDER BY full_date) AS prev_date
      FROM mart)
WHERE prev_date IS NOT NULL AND datediff('day', prev_date, full_date) > 1""",
    "alert_message_text": f"""
SELECT date_key, char_code, {_message(_RATIO_AS_WRITTEN)} AS message FROM mart
WHERE rate_change_pct IS NOT NULL""",
    "duplicate_alerts": """
SELECT full_date, char_code, rule_name, count(*) AS copies, min(alert_id) AS first_alert_id,
       max(alert_id) AS last_alert_id
FROM alert_log GROUP BY full_date, char_code, rule_name HAVING count(*) > 1""",
    "ensure_alert_table": "SELECT * FROM alert_log",
    "federated_stage_mart_query": """
SELECT s.rate_date, s.char_code, s.value AS stage_value, m.rate_value AS mart_rate_value, m.rate_change_pct
FROM stage s JOIN mart m ON m.full_date = s.rate_date AND m.char_code = s.char_code""",
    "generate_fx_alerts": _alerts(
        f"SELECT * FROM mart WHERE {_LATEST_DAY} AND char_code IN {_WATCHLIST} AND abs(rate_change_pct) >= 2.0",
        "char_code", _RATIO_AS_WRITTEN),
    "generate_fx_alerts_intended": _alerts(
        f"SELECT * FROM mart WHERE {_LATEST_DAY} AND char_code IN {_WATCHLIST} AND abs(rate_change_pct) >= 0.02",
        "char_code", _RATIO_AS_PERCENT),
    "alert_backfill_skip_existing": _alerts(
        f"""SELECT * FROM mart m WHERE char_code IN {_WATCHLIST} AND abs(rate_change_pct) >= 0.02
            AND NOT EXISTS (SELECT 1 FROM alert_log a WHERE a.full_date = m.full_date
                            AND a.char_code = m.char_code AND a.rule_name = 'DAILY_FX_MOVE_2PCT')""",
        "full_date, char_code", _RATIO_AS_PERCENT),
}


def shared_blocks() -> str:
    return ",\n".join((_HERE / b).read_text(encoding="utf-8").strip() for b in _BLOCKS)


def oracle_queries() -> dict[str, str]:
    prelude = "WITH " + shared_blocks()
    return {name: prelude + "\n" + final.strip() for name, final in FINAL_SELECTS.items()}
