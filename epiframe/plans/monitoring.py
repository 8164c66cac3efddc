"""Activity reports and alerts over the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import monitoring as MO
from epiframe.operators import seals
from epiframe.sources.tables import read_named
from epiframe.sources.workspace import fresh_dir

AUDIT_LOG_REPORT_SQL = """SELECT user_id, action, outcome, count(DISTINCT event_id) AS events,
  min(ts) AS first_ts, max(ts) AS last_ts FROM access_log GROUP BY user_id, action, outcome"""

DENIED_ACCESS_ALERTS_SQL = """SELECT * FROM (
  SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
    time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end, user_id,
    count(DISTINCT event_id) AS denials
  FROM access_log WHERE outcome = 'denied' GROUP BY 1, 2, 3) WHERE denials >= 3"""

STAGE_METRICS_HISTORY_SQL = """WITH r AS (
  SELECT DISTINCT ON (run_id, stage) * REPLACE (CASE WHEN isnan(seconds) THEN NULL ELSE seconds END AS seconds)
  FROM stage_runs),
p AS (SELECT *, last_value(seconds IGNORE NULLS) OVER (PARTITION BY source, stage ORDER BY started_at, run_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_seconds FROM r)
SELECT run_id, stage, started_at, source, row_count, column_count, seconds, previous_seconds,
  CASE WHEN previous_seconds <> 0 THEN seconds / previous_seconds END AS ratio FROM p"""

DENIED_BURST_ALERTS_SQL = """WITH e AS (SELECT DISTINCT ON (event_id) user_id, ts FROM access_log WHERE outcome = 'denied'),
g AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 10 MINUTE, false)::INT AS apart FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
b AS (SELECT *, sum(apart) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT user_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS denials FROM b
GROUP BY user_id, burst HAVING count(*) >= 3"""

_FIELD_DIGESTS = " || ".join(f"coalesce(unhex(sha256(CAST({text} AS VARCHAR))), unhex(repeat('00', 32)))" for text in (
    "event_id", "epoch_us(ts)", "user_id", "action", "outcome", "source"))
AUDIT_LOG_SEAL_SQL = f"""WITH RECURSIVE e AS (SELECT DISTINCT ON (event_id) * FROM access_log),
tree AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
    list(unhex(sha256({_FIELD_DIGESTS})) ORDER BY event_id) AS d FROM e GROUP BY 1
  UNION ALL
  SELECT day, events, list_transform(range(1, len(d) + 1, 2), lambda i:
    CASE WHEN i < len(d) THEN unhex(sha256(d[i] || d[i + 1])) ELSE d[i] END) FROM tree WHERE len(d) > 1)
SELECT day, events, lower(hex(d[1])) AS root FROM tree WHERE len(d) = 1"""


def audit_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per user, action and outcome, with first and last time."""
    return MO.audit_report(read_named(spark, tables_dir, "access_log"))


def denied_access_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least three denied events in an hour (whole log, batch)."""
    return MO.denied_alerts(read_named(spark, tables_dir, "access_log"))


def stage_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage metrics of all load runs beside those of the run before."""
    return MO.compare_with_previous_run(read_named(spark, tables_dir, "stage_runs"))


def audit_log_seal(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Seal each day of the access log; the hash trees are written to a new path."""
    path = path or fresh_dir(spark, "log-seal")
    seals.write_seal(read_named(spark, tables_dir, "access_log"), path)
    return seals.day_roots(seals.read_seal(spark, path))
