-- The data lines of staged files, split into fields and judged.
WITH split AS (
    SELECT *, [nullif(nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"')
                                  ELSE field END, ''), 'NULL')
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM staged_lines
    WHERE line_no <> 1)
SELECT *,
       len(fields) <> 13
       OR len([v FOR v IN list_select(fields, [5, 7]) IF v IS NOT NULL
               AND NOT (regexp_full_match(v, ' *[+-]?\d+ *') AND try_cast(v AS INTEGER) IS NOT NULL)]) > 0
       OR len([v FOR v IN list_select(fields, [8, 9, 11]) IF v IS NOT NULL
               AND NOT (regexp_full_match(v, ' *[+-]?\d+ *') AND try_cast(v AS BIGINT) IS NOT NULL)]) > 0
       OR len([v FOR v IN list_select(fields, [10, 12, 13]) IF v IS NOT NULL
               AND NOT (regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                        AND coalesce(isfinite(try_cast(v AS DOUBLE)), false))]) > 0
       OR fields[6] IS NOT NULL
          AND NOT (regexp_full_match(fields[6], ' *\d{4}-\d\d-\d\d *') AND try_cast(fields[6] AS DATE) IS NOT NULL)
       AS is_bad
FROM split
