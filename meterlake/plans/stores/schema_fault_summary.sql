SELECT split_part(fault, ':', 1) AS column_name, split_part(fault, ':', 2) AS reason,
       count(*) AS row_count, count(*) FILTER (fault_count = 1) AS only_fault_rows
FROM (SELECT unnest(found) AS fault, len(found) AS fault_count FROM {{relational_faults}})
GROUP BY ALL
