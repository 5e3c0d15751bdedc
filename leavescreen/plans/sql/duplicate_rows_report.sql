-- Rows, distinct rows, repeats and the most copies of one row, per input table.
SELECT 'predictions' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, max(n) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS n FROM predictions GROUP BY ALL) g
UNION ALL
SELECT 'requests' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, max(n) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS n FROM requests GROUP BY ALL) g
UNION ALL
SELECT 'leaves' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, max(n) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS n FROM leaves GROUP BY ALL) g
UNION ALL
SELECT 'reviews' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, max(n) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS n FROM reviews GROUP BY ALL) g
UNION ALL
SELECT 'reasons' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, max(n) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS n FROM reasons GROUP BY ALL) g
UNION ALL
SELECT 'beneficiaries' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, max(n) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS n FROM beneficiaries GROUP BY ALL) g
UNION ALL
SELECT 'contracts' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, max(n) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS n FROM contracts GROUP BY ALL) g
UNION ALL
SELECT 'member_actions' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, max(n) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS n FROM member_actions GROUP BY ALL) g
UNION ALL
SELECT 'day_caps' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, max(n) AS max_copies FROM (SELECT COLUMNS(*), count(*) AS n FROM day_caps GROUP BY ALL) g
