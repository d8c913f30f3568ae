-- Statement items with `number`, their value if it is a finite decimal number.
SELECT
    *,
    CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(try_cast(trim(value, ' ') AS DOUBLE))
         THEN try_cast(trim(value, ' ') AS DOUBLE) END AS number
FROM statement_items
