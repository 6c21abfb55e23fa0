-- Change-feed records of the raw rate table, decoded and classified (DuckDB).
feed_records AS (
    SELECT "partition" AS part, "offset" AS off, "timestamp" AS broker_ts,
           CAST(decode("key") AS JSON) AS k, CAST(decode(value) AS JSON) AS env
    FROM rate_feed
    WHERE topic = 'rawdb.fx.daily_rates_raw' AND value IS NOT NULL
),
rate_events AS (
    SELECT part, off, broker_ts, k, env,
           json_extract_string(env, '$.op') AS op,
           CAST(json_extract_string(env, '$.seq') AS BIGINT) AS seq,
           coalesce(json_type(env, '$.after') = 'OBJECT', false) AS has_after,
           CASE WHEN json_type(env, '$.after') = 'OBJECT' THEN json_extract(env, '$.after') ELSE json_extract(env, '$.before') END AS img
    FROM feed_records
    WHERE json_extract_string(env, '$.source.table') = 'daily_rates_raw'
),
classified_events AS (
    SELECT *,
           CASE
             WHEN NOT has_after THEN NULL
             WHEN json_type(img) <> 'OBJECT' THEN 'bad_type'
             WHEN len(list_filter(json_keys(img), lambda x: x NOT IN
                  ('rate_date', 'num_code', 'char_code', 'nominal', 'name', 'value', 'load_dttm'))) > 0
               THEN 'unknown_field'
             WHEN len(list_filter(['rate_date', 'num_code', 'char_code', 'nominal', 'name', 'value', 'load_dttm'],
                  lambda x: NOT list_contains(json_keys(img), x))) > 0
               THEN 'missing_field'
             WHEN json_type(img, '$.rate_date') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
               OR json_type(img, '$.nominal') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
               OR json_type(img, '$.num_code') NOT IN ('VARCHAR', 'NULL')
               OR json_type(img, '$.char_code') NOT IN ('VARCHAR', 'NULL')
               OR json_type(img, '$.name') NOT IN ('VARCHAR', 'NULL')
               OR json_type(img, '$.load_dttm') NOT IN ('VARCHAR', 'NULL')
               OR json_type(img, '$.value') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
               THEN 'bad_type'
             WHEN json_type(img, '$.rate_date') = 'NULL' OR json_type(img, '$.char_code') = 'NULL'
               OR json_type(img, '$.nominal') = 'NULL' OR json_type(img, '$.name') = 'NULL'
               OR json_type(img, '$.value') = 'NULL' OR json_type(img, '$.load_dttm') = 'NULL'
               THEN 'null_field'
             WHEN length(json_extract_string(img, '$.num_code')) > 3 OR length(json_extract_string(img, '$.char_code')) > 3 THEN 'too_long'
           END AS reason
    FROM rate_events
),
typed_events AS (
    SELECT part AS "partition", off AS "offset", broker_ts, op, seq, has_after, reason,
           DATE '1970-01-01' + CAST(json_extract_string(k, '$.rate_date') AS INTEGER) AS key_date,
           json_extract_string(k, '$.char_code') AS key_code,
           DATE '1970-01-01' + TRY_CAST(json_extract_string(img, '$.rate_date') AS INTEGER) AS rate_date,
           json_extract_string(img, '$.num_code') AS num_code,
           json_extract_string(img, '$.char_code') AS char_code,
           TRY_CAST(json_extract_string(img, '$.nominal') AS INTEGER) AS nominal,
           json_extract_string(img, '$.name') AS name,
           CAST(TRY_CAST(json_extract_string(img, '$.value') AS DOUBLE) AS DECIMAL(18, 6)) AS value,
           TRY_CAST(json_extract_string(img, '$.load_dttm') AS TIMESTAMPTZ) AS load_dttm
    FROM classified_events
),
valid_upserts AS (
    SELECT * FROM typed_events WHERE has_after AND reason IS NULL
)
