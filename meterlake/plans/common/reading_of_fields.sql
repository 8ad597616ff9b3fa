-- The reading in the list `f` of the row to the left; what does not parse is null.
SELECT CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?( UTC)?')
                 AND f[1] NOT LIKE '0000%'
            THEN timezone('UTC', try_cast(replace(f[1], ' UTC', '') AS TIMESTAMP)) END AS datetime,
       CASE WHEN regexp_full_match(f[2], '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast(f[2] AS DOUBLE))
            THEN try_cast(f[2] AS DOUBLE) END AS consumption,
       f[3] AS meter_id
