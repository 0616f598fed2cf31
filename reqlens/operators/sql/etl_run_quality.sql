SELECT run_id, source_type, total_rows, inserted_rows, rejected_rows,
       CAST((2 * 10000 * inserted_rows::HUGEINT + total_rows) // (2 * NULLIF(total_rows, 0)) AS DOUBLE) / 100 AS inserted_pct,
       CAST((2 * 10000 * rejected_rows::HUGEINT + total_rows) // (2 * NULLIF(total_rows, 0)) AS DOUBLE) / 100 AS rejected_pct,
       load_time
FROM etl_metrics
ORDER BY load_time DESC, run_id
