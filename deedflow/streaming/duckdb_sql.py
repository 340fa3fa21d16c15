"""DuckDB SQL stating the final results of the streaming jobs over the
whole ``deal_lines`` table, for tests."""

from __future__ import annotations

from deedflow.plans.duckdb_sql import BASE_CTES, TOWER_TIMELINE_LENIENT_SQL, _roc_date

# The streamed timeline ends equal to the lenient batch timeline.
STREAM_TOWER_TIMELINE_SQL = TOWER_TIMELINE_LENIENT_SQL

STREAM_LATE_TRANSACTIONS_SQL = f"""WITH {BASE_CTES}
SELECT release, file_name, line_no, serial_num, d AS date, landed_at,
  CAST(date_diff('day', d, CAST(landed_at AS DATE)) AS INTEGER) AS lag_days
FROM (SELECT *, {_roc_date('trans_date')} AS d FROM data)
WHERE d IS NOT NULL AND date_diff('day', d, CAST(landed_at AS DATE)) > 365"""

STREAM_LANDING_COUNTS_SQL = """
SELECT file_name, time_bucket(INTERVAL '1 hour', landed_at) AS window_start,
  time_bucket(INTERVAL '1 hour', landed_at) + INTERVAL '1 hour' AS window_end, count(*) AS n_lines
FROM deal_lines GROUP BY ALL"""
