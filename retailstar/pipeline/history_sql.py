"""Run-history reports and measured lineage, stated in DuckDB SQL, to test the Spark jobs."""

from __future__ import annotations

from retailstar.operators.star_sql import with_star

LATEST_RUN_SQL = """
SELECT job_name, count(*) AS runs,
       arg_max(run_id, (started_at, run_id)) AS latest_run_id,
       max(started_at) AS latest_started_at,
       arg_max_null(finished_at, (started_at, run_id)) AS latest_finished_at,
       arg_max_null(status, (started_at, run_id)) AS latest_status,
       arg_max_null(quality_score, (started_at, run_id)) AS latest_quality_score
FROM etl_runs GROUP BY job_name"""

ERROR_SUMMARY_SQL = """
SELECT error_type, count(*) AS error_count,
       arg_min(error_id, (logged_at, error_id)) AS first_error_id, min(logged_at) AS first_logged_at,
       arg_max(error_id, (logged_at, error_id)) AS latest_error_id, max(logged_at) AS latest_logged_at,
       (SELECT count(*) FROM etl_errors) AS total_errors,
       CASE WHEN (SELECT count(*) FROM etl_errors) > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS pipeline_status,
       CASE error_type
         WHEN 'DataValidationError' THEN 'Review source data quality and implement additional validation rules'
         WHEN 'DatabaseConnectionError' THEN 'Check database connectivity and connection pool settings'
         WHEN 'DataTransformationError' THEN 'Review data transformation logic and handle edge cases'
         WHEN 'DataQualityError' THEN 'Implement stricter data quality checks and monitoring'
       END AS recommendation
FROM etl_errors GROUP BY error_type"""

LOAD_LINEAGE_SQL = with_star("""
SELECT r.source, r.source_file, r.rows_read, coalesce(k.rows_kept, 0) AS rows_kept,
       CASE WHEN r.source IN ('orders', 'payments') THEN coalesce(f.fact_rows, 0) END AS fact_rows
FROM (SELECT 'customers' AS source, source_file, count(*) AS rows_read FROM raw_customers GROUP BY source_file
      UNION ALL SELECT 'products', source_file, count(*) FROM raw_products GROUP BY source_file
      UNION ALL SELECT 'orders', source_file, count(*) FROM raw_order_lines GROUP BY source_file
      UNION ALL SELECT 'payments', source_file, count(*) FROM raw_payments GROUP BY source_file) r
LEFT JOIN (SELECT 'customers' AS source, source_file, count(*) AS rows_kept FROM clean_customers GROUP BY source_file
      UNION ALL SELECT 'products', source_file, count(*) FROM clean_products GROUP BY source_file
      UNION ALL SELECT 'orders', source_file, count(*) FROM clean_order_lines GROUP BY source_file
      UNION ALL SELECT 'payments', source_file, count(*) FROM clean_payments GROUP BY source_file) k
  ON r.source = k.source AND r.source_file = k.source_file
LEFT JOIN (SELECT 'orders' AS source, l.source_file, count(*) AS fact_rows
           FROM clean_order_lines l LEFT JOIN clean_payments y ON l.order_id = y.order_id GROUP BY l.source_file
           UNION ALL
           SELECT 'payments', y.source_file, count(*)
           FROM clean_order_lines l JOIN clean_payments y ON l.order_id = y.order_id GROUP BY y.source_file) f
  ON r.source = f.source AND r.source_file = f.source_file""")

HISTORY_SQL = {
    "latest_run": LATEST_RUN_SQL,
    "error_summary": ERROR_SUMMARY_SQL,
    "load_lineage": LOAD_LINEAGE_SQL,
}
