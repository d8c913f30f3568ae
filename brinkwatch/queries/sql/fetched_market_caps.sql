WITH records AS (
    SELECT DISTINCT
        *,
        CASE WHEN json_valid(info) THEN json_type(info) = 'OBJECT' ELSE false END AS is_object,
        CASE WHEN json_valid(info) THEN trim(json_extract_string(info, '$.marketCap'), ' ') END AS figure
    FROM fetch_log
), judged AS (
    SELECT
        *,
        CASE WHEN info IS NULL THEN 'no_info'
             WHEN NOT is_object THEN 'bad_json'
             WHEN figure IS NULL THEN 'absent'
             WHEN regexp_full_match(figure, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(figure AS DOUBLE)) THEN 'ok'
             ELSE 'not_numeric' END AS cap_status
    FROM records
)
SELECT fetch_id, ticker, fetched_at, if(cap_status = 'ok', try_cast(figure AS DOUBLE), 0) AS market_cap, cap_status
FROM judged
