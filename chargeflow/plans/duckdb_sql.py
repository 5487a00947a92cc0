"""The jobs' results stated as DuckDB SQL, to cross-check the Spark plans.

Each constant is a standalone query over views named after the tables
(``charge_sessions``, ``charger_status``, ...).  It states *what* a job returns
in plain relational terms -- a direct range join, whole-series windows -- so an
independent engine can confirm the distributed plan's rows.  DuckDB differs
from Spark in ways that matter here, handled explicitly: ascending order puts
NULL last (so every order says ``NULLS FIRST``), integer division by zero is
infinity (so divisors go through ``NULLIF``), and null-safe equality is
``IS NOT DISTINCT FROM``.
"""

_MATCHED = """
sessions AS (
  SELECT id, charger_id, energy, start_time, end_time FROM charge_sessions
),
pairs AS (
  SELECT s.id, s.charger_id, s.energy, s.start_time, s.end_time,
         t.charger_phases, t.charger_timestamp
  FROM sessions s JOIN charger_status t
    ON s.charger_id IS NOT DISTINCT FROM t.charger_id
   AND t.charger_timestamp >= s.start_time AND t.charger_timestamp <= s.end_time
),
elements AS (
  SELECT id, charger_id, energy, start_time, end_time, charger_timestamp,
         unnest(charger_phases) AS p
  FROM pairs
),
readings AS (
  SELECT id, charger_id, energy, start_time, end_time, charger_timestamp,
         p.id AS phase_id, p.temperature AS temperature,
         p.ac_current_rms AS ac_current_rms, p.ac_voltage_rms AS ac_voltage_rms
  FROM elements
)"""

_PHASE_ROWS = (
    _MATCHED
    + """,
phase_rows AS (
  SELECT id, charger_id, energy, start_time, end_time, phase_id,
    list([charger_timestamp, temperature] ORDER BY charger_timestamp, temperature NULLS FIRST) AS temperature,
    list([charger_timestamp, ac_current_rms] ORDER BY charger_timestamp, ac_current_rms NULLS FIRST) AS ac_current_rms,
    list([charger_timestamp, ac_voltage_rms] ORDER BY charger_timestamp, ac_voltage_rms NULLS FIRST) AS ac_voltage_rms,
    avg(temperature) AS avg_temperature, avg(ac_current_rms) AS avg_ac_current_rms,
    avg(ac_voltage_rms) AS avg_ac_voltage_rms,
    max(temperature) AS max_temperature, max(ac_current_rms) AS max_ac_current_rms,
    max(ac_voltage_rms) AS max_ac_voltage_rms,
    min(temperature) AS min_temperature, min(ac_current_rms) AS min_ac_current_rms,
    min(ac_voltage_rms) AS min_ac_voltage_rms
  FROM readings
  GROUP BY id, charger_id, energy, start_time, end_time, phase_id
),
profiles AS (
  SELECT id, charger_id, energy, start_time, end_time,
         end_time - start_time AS session_time,
         count(*) AS n_phases
  FROM phase_rows
  GROUP BY id, charger_id, energy, start_time, end_time
)"""
)

_POINTS = (
    _MATCHED
    + """,
points AS (
  SELECT id, charger_id, phase_id, charger_timestamp AS sensor_time, temperature AS var_value,
         'temperature' AS measure FROM readings
  UNION ALL
  SELECT id, charger_id, phase_id, charger_timestamp, ac_current_rms, 'ac_current_rms' FROM readings
  UNION ALL
  SELECT id, charger_id, phase_id, charger_timestamp, ac_voltage_rms, 'ac_voltage_rms' FROM readings
),
paired AS (
  SELECT *, lag(var_value) OVER (
      PARTITION BY id, phase_id, measure
      ORDER BY sensor_time NULLS FIRST, var_value NULLS FIRST, charger_id NULLS FIRST) AS previous_value
  FROM points
),
compared AS (
  SELECT * FROM paired WHERE previous_value IS NOT NULL
),
changes AS (
  SELECT id, charger_id, phase_id, sensor_time, var_value, previous_value, measure
  FROM compared
  WHERE abs(1.0 - previous_value::DOUBLE / NULLIF(var_value, 0)::DOUBLE) > 0.1
)"""
)

PRUNE_COLUMNS = """
SELECT 'session' AS side, id, charger_id, energy, start_time, end_time,
       NULL::STRUCT(id BIGINT, temperature BIGINT, ac_current_rms BIGINT, ac_voltage_rms BIGINT)[] AS charger_phases,
       NULL::BIGINT AS charger_timestamp
FROM charge_sessions
UNION ALL
SELECT 'status', NULL, charger_id, NULL, NULL, NULL, charger_phases, charger_timestamp
FROM charger_status
"""

SESSION_TIME = """
SELECT id, charger_id, user_id, energy, total_cost, start_time, end_time,
       end_time - start_time AS session_time
FROM charge_sessions
"""

SESSION_STATUS_JOIN = (
    "WITH"
    + _MATCHED
    + """
SELECT * FROM pairs
UNION ALL
SELECT s.id, s.charger_id, s.energy, s.start_time, s.end_time, NULL, NULL
FROM sessions s
WHERE NOT EXISTS (
  SELECT 1 FROM charger_status t
  WHERE s.charger_id IS NOT DISTINCT FROM t.charger_id
    AND t.charger_timestamp >= s.start_time AND t.charger_timestamp <= s.end_time)
"""
)

EXPLODE_BY_PHASE = "WITH" + _MATCHED + "\nSELECT * FROM readings\n"

PHASE_SERIES = (
    "WITH"
    + _PHASE_ROWS
    + """
SELECT id, charger_id, energy, start_time, end_time, phase_id,
       temperature, ac_current_rms, ac_voltage_rms
FROM phase_rows
"""
)

PHASE_STATS = (
    "WITH"
    + _PHASE_ROWS
    + """
SELECT id, charger_id, energy, start_time, end_time, phase_id,
       avg_temperature, avg_ac_current_rms, avg_ac_voltage_rms,
       max_temperature, max_ac_current_rms, max_ac_voltage_rms,
       min_temperature, min_ac_current_rms, min_ac_voltage_rms
FROM phase_rows
"""
)

MERGE_PHASES = "WITH" + _PHASE_ROWS + "\nSELECT * FROM phase_rows\n"

SESSION_PROFILES = (
    "WITH" + _PHASE_ROWS + "\nSELECT *, end_time - start_time AS session_time FROM phase_rows\n"
)

PROFILE_PHASES = (
    "WITH"
    + _PHASE_ROWS
    + """
SELECT id, charger_id, phase_id AS key, temperature, ac_current_rms, ac_voltage_rms,
       avg_temperature, avg_ac_current_rms, avg_ac_voltage_rms,
       max_temperature, max_ac_current_rms, max_ac_voltage_rms,
       min_temperature, min_ac_current_rms, min_ac_voltage_rms
FROM phase_rows
"""
)

PROFILE_LOOKUP = (
    "WITH"
    + _PHASE_ROWS
    + """,
target AS (SELECT min(id) AS id FROM phase_rows WHERE phase_id = 2)
SELECT p.id, p.charger_id, p.energy, r.min_temperature::DOUBLE AS value
FROM profiles p
JOIN target ON p.id = target.id
LEFT JOIN phase_rows r
  ON r.id = p.id AND r.charger_id IS NOT DISTINCT FROM p.charger_id
 AND r.energy IS NOT DISTINCT FROM p.energy AND r.start_time = p.start_time
 AND r.end_time = p.end_time AND r.phase_id = 2
"""
)

MEASURE_SERIES = (
    "WITH"
    + _MATCHED
    + """
SELECT id, charger_id, phase_id, charger_timestamp AS sensor_time, ac_current_rms AS var_value
FROM readings
"""
)

_CURRENT_PAIRS = (
    _MATCHED
    + """,
current_pairs AS (
  SELECT id, charger_id, phase_id, charger_timestamp AS sensor_time, ac_current_rms AS var_value,
         lag(ac_current_rms) OVER (
           PARTITION BY id, phase_id
           ORDER BY charger_timestamp NULLS FIRST, ac_current_rms NULLS FIRST, charger_id NULLS FIRST
         ) AS previous_value
  FROM readings
)"""
)

PREVIOUS_VALUE = (
    "WITH" + _CURRENT_PAIRS + "\nSELECT * FROM current_pairs WHERE previous_value IS NOT NULL\n"
)

RELATIVE_CHANGE_ANOMALIES = (
    "WITH"
    + _CURRENT_PAIRS
    + """
SELECT * FROM current_pairs
WHERE previous_value IS NOT NULL
  AND abs(1.0 - previous_value::DOUBLE / NULLIF(var_value, 0)::DOUBLE) > 0.25
"""
)

UNION_MEASURES = (
    "WITH"
    + _POINTS
    + """
SELECT id, charger_id, phase_id, sensor_time, var_value, previous_value, measure
FROM compared
WHERE abs(1.0 - previous_value::DOUBLE / NULLIF(var_value, 0)::DOUBLE) > 0.2
"""
)

BIG_CHANGES_REPORT = "WITH" + _POINTS + "\nSELECT * FROM changes\n"

CHANGES_FROM_READINGS = BIG_CHANGES_REPORT

AVG_SESSION_TIME = (
    "WITH"
    + _PHASE_ROWS
    + "\nSELECT charger_id, avg(session_time) AS avg_session_time FROM profiles GROUP BY charger_id\n"
)

SESSION_BRIEFING = (
    "WITH"
    + _PHASE_ROWS
    + ","
    + _POINTS.replace(_MATCHED + ",", "", 1)
    + """
SELECT (SELECT count(*) FROM profiles) AS n_profiles,
       (SELECT count(*) FROM changes) AS n_anomalies,
       (SELECT count(*) FROM (SELECT charger_id FROM profiles GROUP BY charger_id)) AS n_chargers
"""
)

PUBLISH_BRIEFING_TABLES = (
    "WITH"
    + _PHASE_ROWS
    + ","
    + _POINTS.replace(_MATCHED + ",", "", 1)
    + """
SELECT 'session_profiles' AS table_name, count(*) AS row_count FROM profiles
UNION ALL SELECT 'big_changes_report', count(*) FROM changes
UNION ALL SELECT 'avg_session_time', count(*) FROM (SELECT charger_id FROM profiles GROUP BY charger_id)
"""
)

CHARGER_BRIEFING = (
    "WITH"
    + _PHASE_ROWS
    + ","
    + _POINTS.replace(_MATCHED + ",", "", 1)
    + """,
per_charger AS (
  SELECT charger_id, count(*) AS n_profiles, avg(session_time) AS avg_session_time
  FROM profiles GROUP BY charger_id
),
per_change AS (SELECT charger_id, count(*) AS n_changes FROM changes GROUP BY charger_id)
SELECT p.charger_id, p.n_profiles, p.avg_session_time, coalesce(c.n_changes, 0) AS n_changes
FROM per_charger p LEFT JOIN per_change c ON p.charger_id IS NOT DISTINCT FROM c.charger_id
"""
)

CHANGE_COUNTS_BY_MEASURE = (
    "WITH" + _POINTS + "\nSELECT measure, count(*) AS n_changes FROM changes GROUP BY measure\n"
)

CHANGE_RATE_BY_CHARGER_PHASE = (
    "WITH"
    + _POINTS
    + """
SELECT charger_id, phase_id, measure, count(*) AS n_compared,
       count(*) FILTER (WHERE abs(1.0 - previous_value::DOUBLE / NULLIF(var_value, 0)::DOUBLE) > 0.1) AS n_changes,
       (count(*) FILTER (WHERE abs(1.0 - previous_value::DOUBLE / NULLIF(var_value, 0)::DOUBLE) > 0.1))::DOUBLE
         / count(*) AS change_rate
FROM compared
GROUP BY charger_id, phase_id, measure
"""
)

PHASE_STATS_BY_CHARGER = (
    "WITH"
    + _MATCHED
    + """
SELECT charger_id, phase_id, count(*) AS n_readings,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature,
       avg(ac_current_rms) AS avg_ac_current_rms, max(ac_current_rms) AS max_ac_current_rms,
       min(ac_current_rms) AS min_ac_current_rms,
       avg(ac_voltage_rms) AS avg_ac_voltage_rms, max(ac_voltage_rms) AS max_ac_voltage_rms,
       min(ac_voltage_rms) AS min_ac_voltage_rms
FROM readings
GROUP BY charger_id, phase_id
"""
)

UNMATCHED_SESSIONS = """
SELECT s.*,
  (SELECT count(*) FROM charger_status t
   WHERE s.charger_id IS NOT DISTINCT FROM t.charger_id
     AND t.charger_timestamp >= s.start_time AND t.charger_timestamp <= s.end_time) AS matched_reports
FROM charge_sessions s
WHERE NOT EXISTS (
  SELECT 1 FROM charger_status t
  WHERE s.charger_id IS NOT DISTINCT FROM t.charger_id
    AND t.charger_timestamp >= s.start_time AND t.charger_timestamp <= s.end_time
    AND len(t.charger_phases) > 0)
"""

UNMATCHED_READINGS = """
SELECT t.id, t.charger_id, t.charger_timestamp, t.server_timestamp,
       len(t.charger_phases)::INTEGER AS n_phases
FROM charger_status t
WHERE NOT EXISTS (
  SELECT 1 FROM charge_sessions s
  WHERE s.charger_id IS NOT DISTINCT FROM t.charger_id
    AND t.charger_timestamp >= s.start_time AND t.charger_timestamp <= s.end_time)
"""

READINGS_PER_SESSION = (
    "WITH"
    + _PHASE_ROWS
    + """
SELECT id, charger_id, energy, start_time, end_time, phase_id,
       len(temperature)::INTEGER AS n_points,
       len(list_filter(temperature, lambda x: x[2] IS NOT NULL))::INTEGER AS n_temperature,
       len(list_filter(ac_current_rms, lambda x: x[2] IS NOT NULL))::INTEGER AS n_current,
       len(list_filter(ac_voltage_rms, lambda x: x[2] IS NOT NULL))::INTEGER AS n_voltage
FROM phase_rows
"""
)

PHASE_IMBALANCE = (
    "WITH"
    + _PHASE_ROWS
    + """
SELECT id, charger_id, energy, start_time, end_time,
       count(avg_ac_current_rms)::INTEGER AS n_phases,
       max(avg_ac_current_rms) - min(avg_ac_current_rms) AS current_imbalance
FROM phase_rows
GROUP BY id, charger_id, energy, start_time, end_time
HAVING count(avg_ac_current_rms) >= 2
"""
)

TOP_SESSIONS_BY_MAX_TEMPERATURE = (
    "WITH"
    + _PHASE_ROWS
    + """,
peaks AS (
  SELECT id, charger_id, energy, start_time, end_time, max(max_temperature) AS peak
  FROM phase_rows GROUP BY id, charger_id, energy, start_time, end_time
  HAVING max(max_temperature) IS NOT NULL
),
ranked AS (
  SELECT p.*, (SELECT min(r.phase_id) FROM phase_rows r
               WHERE r.id IS NOT DISTINCT FROM p.id AND r.charger_id IS NOT DISTINCT FROM p.charger_id
                 AND r.energy IS NOT DISTINCT FROM p.energy AND r.start_time = p.start_time
                 AND r.end_time = p.end_time AND r.max_temperature = p.peak) AS phase_id,
         row_number() OVER (ORDER BY peak DESC, id NULLS FIRST, charger_id NULLS FIRST,
                            energy NULLS FIRST, start_time NULLS FIRST, end_time NULLS FIRST) AS rank
  FROM peaks p
)
SELECT id, charger_id, energy, start_time, end_time, peak, phase_id, rank::INTEGER AS rank
FROM ranked WHERE rank <= 10
"""
)

DEDUP_SESSIONS = "SELECT DISTINCT * FROM charge_sessions\n"

DEDUP_STATUS_REPORTS = """
SELECT id, any_value(charger_id) AS charger_id, any_value(charger_phases) AS charger_phases,
       any_value(charger_timestamp) AS charger_timestamp, any_value(server_timestamp) AS server_timestamp
FROM charger_status GROUP BY id
"""

CONFLICTING_SESSION_IDS = """
WITH rows AS (SELECT * FROM charge_sessions WHERE id IS NOT NULL)
SELECT id, count(*) AS n_rows,
       count(DISTINCT (charger_id, user_id, energy, total_cost, start_time, end_time)) AS n_variants,
       count(DISTINCT (charger_id, energy, start_time, end_time)) AS n_profile_keys
FROM rows GROUP BY id
HAVING count(DISTINCT (charger_id, user_id, energy, total_cost, start_time, end_time)) > 1
"""

SESSION_VALIDATION = """
WITH copies AS (
  SELECT id, charger_id, user_id, energy, total_cost, start_time, end_time, count(*) AS copies
  FROM charge_sessions GROUP BY ALL
),
variants AS (SELECT id, count(*) AS n FROM copies WHERE id IS NOT NULL GROUP BY id),
flagged AS (
  SELECT c.*, list_sort(list_filter([
      CASE WHEN c.id IS NULL THEN 'null_id' END,
      CASE WHEN c.charger_id IS NULL THEN 'null_charger' END,
      CASE WHEN c.start_time IS NULL THEN 'null_start' END,
      CASE WHEN c.end_time IS NULL THEN 'open' END,
      CASE WHEN c.end_time < c.start_time THEN 'reversed' END,
      CASE WHEN c.end_time = c.start_time THEN 'zero_length' END,
      CASE WHEN c.copies > 1 THEN 'repeated' END,
      CASE WHEN coalesce(v.n, 0) > 1 THEN 'conflicting_id' END], lambda x: x IS NOT NULL)) AS issues
  FROM copies c LEFT JOIN variants v ON c.id = v.id
)
SELECT * FROM flagged WHERE len(issues) > 0
"""

STATUS_VALIDATION = """
WITH per_id AS (
  SELECT id, any_value(charger_id) AS charger_id, any_value(charger_timestamp) AS charger_timestamp,
         any_value(server_timestamp) AS server_timestamp, any_value(charger_phases) AS phases,
         count(*) AS copies
  FROM charger_status GROUP BY id
),
flagged AS (
  SELECT id, charger_id, charger_timestamp, copies, list_sort(list_filter([
      CASE WHEN phases IS NULL THEN 'null_phases' END,
      CASE WHEN len(phases) = 0 THEN 'empty_phases' END,
      CASE WHEN len(list_distinct(list_transform(phases, lambda p: p.id))) < len(phases) THEN 'repeated_phase' END,
      CASE WHEN len(list_filter(phases, lambda p: p.temperature IS NULL OR p.ac_current_rms IS NULL
                                         OR p.ac_voltage_rms IS NULL)) > 0 THEN 'null_measure' END,
      CASE WHEN copies > 1 THEN 'repeated_report' END,
      CASE WHEN charger_timestamp > floor(epoch_us(server_timestamp) / 1000000) THEN 'clock_ahead' END],
      lambda x: x IS NOT NULL)) AS issues
  FROM per_id
)
SELECT * FROM flagged WHERE len(issues) > 0
"""

_CANDIDATES = """
candidates AS (
  SELECT DISTINCT id, charger_id, start_time, end_time FROM charge_sessions
  WHERE id IS NOT NULL AND charger_id IS NOT NULL AND start_time IS NOT NULL
    AND end_time IS NOT NULL AND start_time <= end_time
)"""

OVERLAPPING_SESSIONS = (
    "WITH"
    + _CANDIDATES
    + """
SELECT a.charger_id, a.id AS id_a, b.id AS id_b,
       greatest(a.start_time, b.start_time) AS overlap_start,
       least(a.end_time, b.end_time) AS overlap_end
FROM candidates a JOIN candidates b
  ON a.charger_id = b.charger_id AND a.id < b.id
 AND greatest(a.start_time, b.start_time) <= least(a.end_time, b.end_time)
"""
)

OVERLAP_GROUPS = (
    "WITH"
    + _CANDIDATES
    + """,
scanned AS (
  SELECT *, max(end_time) OVER (PARTITION BY charger_id ORDER BY start_time, end_time, id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
  FROM candidates
),
numbered AS (
  SELECT *, sum(CASE WHEN prior_end IS NULL OR start_time > prior_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY charger_id ORDER BY start_time, end_time, id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM scanned
),
groups AS (
  SELECT charger_id, grp, min(id) AS group_id, min(start_time) AS group_start,
         max(end_time) AS group_end, count(DISTINCT id) AS group_size
  FROM numbered GROUP BY charger_id, grp
)
SELECT n.id, n.charger_id, n.start_time, n.end_time, g.group_id, g.group_start, g.group_end, g.group_size
FROM numbered n JOIN groups g ON n.charger_id = g.charger_id AND n.grp = g.grp
"""
)

CHARGER_OCCUPANCY_BY_DAY = OVERLAP_GROUPS.replace(
    """
SELECT n.id, n.charger_id, n.start_time, n.end_time, g.group_id, g.group_start, g.group_end, g.group_size
FROM numbered n JOIN groups g ON n.charger_id = g.charger_id AND n.grp = g.grp
""",
    """,
spread AS (
  SELECT charger_id, group_start, group_end,
         unnest(generate_series(floor(group_start / 86400)::BIGINT, floor(group_end / 86400)::BIGINT)) AS d
  FROM groups
),
covered AS (
  SELECT charger_id, d,
         greatest(least(group_end, d * 86400 + 86400) - greatest(group_start, d * 86400), 0) AS secs
  FROM spread
)
SELECT charger_id, DATE '1970-01-01' + d::INTEGER AS day, sum(secs)::BIGINT AS occupied_seconds,
       count(*) AS n_groups, sum(secs) / 86400.0 AS occupancy
FROM covered GROUP BY charger_id, d
""",
)

CHARGER_SESSION_SUMMARY = """
WITH d AS (SELECT DISTINCT * FROM charge_sessions)
SELECT charger_id, count(DISTINCT id) AS n_sessions,
       count(*) FILTER (WHERE end_time IS NULL) AS n_open,
       sum(energy)::BIGINT AS total_energy,
       avg(end_time - start_time) AS avg_duration
FROM d GROUP BY charger_id
"""

DAILY_ENERGY_BY_CHARGER = """
WITH d AS (SELECT DISTINCT * FROM charge_sessions)
SELECT charger_id, (DATE '1970-01-01' + CAST(floor(start_time / 86400) AS INTEGER)) AS day,
       count(DISTINCT id) AS n_sessions, sum(energy)::BIGINT AS energy
FROM d WHERE start_time IS NOT NULL
GROUP BY ALL
"""

REPORT_DELAY_BY_CHARGER = """
WITH r AS (
  SELECT id, any_value(charger_id) AS charger_id,
         any_value(epoch_us(server_timestamp) / 1000000.0 - charger_timestamp) AS delay
  FROM charger_status GROUP BY id
)
SELECT charger_id, count(*) AS n_reports, avg(delay) AS avg_delay, max(delay) AS max_delay,
       min(delay) AS min_delay, count(*) FILTER (WHERE delay > 600) AS n_late
FROM r GROUP BY charger_id
"""

READING_GAPS = """
WITH r AS (
  SELECT id, any_value(charger_id) AS charger_id, any_value(charger_timestamp) AS ts
  FROM charger_status GROUP BY id
),
paired AS (
  SELECT charger_id, id, ts,
         lag(ts) OVER (PARTITION BY charger_id ORDER BY ts, id) AS prev_ts,
         lag(id) OVER (PARTITION BY charger_id ORDER BY ts, id) AS prev_id
  FROM r
)
SELECT charger_id, prev_ts AS gap_start, ts AS gap_end, ts - prev_ts AS gap_seconds,
       prev_id AS first_id, id AS next_id
FROM paired WHERE prev_ts IS NOT NULL AND ts - prev_ts > 3600
"""

READING_ZSCORE_OUTLIERS = """
WITH r AS (
  SELECT id, any_value(charger_id) AS charger_id, any_value(charger_timestamp) AS ts,
         any_value(charger_phases) AS phases
  FROM charger_status GROUP BY id
),
e AS (SELECT id, charger_id, ts, unnest(phases) AS p FROM r WHERE charger_id IS NOT NULL),
v AS (
  SELECT id, charger_id, p.id AS phase_id, 'temperature' AS measure, ts, p.temperature AS value FROM e
  UNION ALL SELECT id, charger_id, p.id, 'ac_current_rms', ts, p.ac_current_rms FROM e
  UNION ALL SELECT id, charger_id, p.id, 'ac_voltage_rms', ts, p.ac_voltage_rms FROM e
),
s AS (
  SELECT charger_id, phase_id, measure, avg(value) AS mean, stddev_pop(value) AS deviation
  FROM v GROUP BY ALL
)
SELECT v.id, v.charger_id, v.phase_id, v.measure, v.ts AS charger_timestamp, v.value, s.mean, s.deviation
FROM v JOIN s ON v.charger_id = s.charger_id AND v.phase_id IS NOT DISTINCT FROM s.phase_id
             AND v.measure = s.measure
WHERE s.deviation > 0 AND v.value IS NOT NULL AND abs(v.value - s.mean) > 3 * s.deviation
"""

SESSION_ENERGY_MODEL = """
WITH d AS (SELECT DISTINCT * FROM charge_sessions),
t AS (
  SELECT (end_time - start_time)::DOUBLE AS x, energy::DOUBLE AS y FROM d
  WHERE energy > 0 AND end_time > start_time
)
SELECT regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, count(*) AS n_rows,
       regr_r2(y, x) AS r2
FROM t
"""

BY_QUERY = {
    "prune_columns": PRUNE_COLUMNS,
    "session_time": SESSION_TIME,
    "session_status_join": SESSION_STATUS_JOIN,
    "explode_by_phase": EXPLODE_BY_PHASE,
    "phase_series": PHASE_SERIES,
    "phase_stats": PHASE_STATS,
    "merge_phases": MERGE_PHASES,
    "session_profiles": SESSION_PROFILES,
    "profile_phases": PROFILE_PHASES,
    "profile_lookup": PROFILE_LOOKUP,
    "measure_series": MEASURE_SERIES,
    "previous_value": PREVIOUS_VALUE,
    "relative_change_anomalies": RELATIVE_CHANGE_ANOMALIES,
    "union_measures": UNION_MEASURES,
    "big_changes_report": BIG_CHANGES_REPORT,
    "changes_from_readings": CHANGES_FROM_READINGS,
    "avg_session_time": AVG_SESSION_TIME,
    "charger_briefing": CHARGER_BRIEFING,
    "change_counts_by_measure": CHANGE_COUNTS_BY_MEASURE,
    "change_rate_by_charger_phase": CHANGE_RATE_BY_CHARGER_PHASE,
    "phase_stats_by_charger": PHASE_STATS_BY_CHARGER,
    "unmatched_sessions": UNMATCHED_SESSIONS,
    "unmatched_readings": UNMATCHED_READINGS,
    "readings_per_session": READINGS_PER_SESSION,
    "phase_imbalance": PHASE_IMBALANCE,
    "top_sessions_by_max_temperature": TOP_SESSIONS_BY_MAX_TEMPERATURE,
    "dedup_sessions": DEDUP_SESSIONS,
    "dedup_status_reports": DEDUP_STATUS_REPORTS,
    "conflicting_session_ids": CONFLICTING_SESSION_IDS,
    "session_validation": SESSION_VALIDATION,
    "status_validation": STATUS_VALIDATION,
    "overlapping_sessions": OVERLAPPING_SESSIONS,
    "overlap_groups": OVERLAP_GROUPS,
    "charger_session_summary": CHARGER_SESSION_SUMMARY,
    "charger_occupancy_by_day": CHARGER_OCCUPANCY_BY_DAY,
    "daily_energy_by_charger": DAILY_ENERGY_BY_CHARGER,
    "report_delay_by_charger": REPORT_DELAY_BY_CHARGER,
    "reading_gaps": READING_GAPS,
    "reading_zscore_outliers": READING_ZSCORE_OUTLIERS,
    "session_energy_model": SESSION_ENERGY_MODEL,
}


# --- raw JSON Lines feeds ------------------------------------------------------------
# DuckDB's own JSON functions check each field's JSON type against the declared
# type; a timestamp must be ISO-8601 text with a zone.

_TS_TEXT = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$'"


def _present(doc: str, path: str) -> str:
    return f"coalesce(json_type({doc}, '{path}'), 'NULL') <> 'NULL'"


def _int_ok(doc: str, path: str) -> str:
    """A JSON integer that fits a BIGINT."""
    return (
        f"(json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string({doc}, '{path}') AS BIGINT) IS NOT NULL)"
    )


def _int_value(doc: str, path: str) -> str:
    return f"CASE WHEN {_int_ok(doc, path)} THEN json_extract_string({doc}, '{path}')::BIGINT END"


def _int_bad(doc: str, path: str) -> str:
    return f"({_present(doc, path)} AND NOT {_int_ok(doc, path)})"


_COST_V = "TRY_CAST(json_extract_string(t, '$.total_cost') AS DECIMAL(38,18))"
_COST_OK = f"(json_type(t, '$.total_cost') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND {_COST_V} IS NOT NULL)"

_SESSION_PARSE = f"""
f AS (
  SELECT source_file, line_no, line, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM session_feed
),
j AS (
  SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS is_obj FROM f
),
parsed AS (
  SELECT source_file, line_no, line,
    CASE WHEN is_obj THEN {_int_value('t', '$.id')} END AS id,
    CASE WHEN is_obj THEN {_int_value('t', '$.charger_id')} END AS charger_id,
    CASE WHEN is_obj THEN {_int_value('t', '$.user_id')} END AS user_id,
    CASE WHEN is_obj THEN {_int_value('t', '$.energy')} END AS energy,
    CASE WHEN is_obj AND {_COST_OK} THEN {_COST_V} END AS total_cost,
    CASE WHEN is_obj THEN {_int_value('t', '$.start_time')} END AS start_time,
    CASE WHEN is_obj THEN {_int_value('t', '$.end_time')} END AS end_time,
    CASE
      WHEN NOT is_obj THEN 'not_json'
      WHEN {_int_bad('t', '$.id')} OR {_int_bad('t', '$.charger_id')} OR {_int_bad('t', '$.user_id')}
        OR {_int_bad('t', '$.energy')} OR ({_present('t', '$.total_cost')} AND NOT {_COST_OK})
        OR {_int_bad('t', '$.start_time')} OR {_int_bad('t', '$.end_time')} THEN 'bad_type'
      WHEN NOT {_present('t', '$.id')} THEN 'missing_required'
    END AS reason
  FROM j
)"""

_SERVER_OK = (
    "(json_type(t, '$.server_timestamp') = 'VARCHAR' AND regexp_matches(json_extract_string(t, "
    f"'$.server_timestamp'), {_TS_TEXT}) AND TRY_CAST(json_extract_string(t, '$.server_timestamp') "
    "AS TIMESTAMPTZ) IS NOT NULL)"
)

_STATUS_PARSE = f"""
f AS (
  SELECT source_file, line_no, line, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM status_feed
),
j AS (
  SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS is_obj FROM f
),
k AS (
  SELECT *,
    CASE WHEN is_obj AND json_type(t, '$.charger_phases') = 'ARRAY'
         THEN json_extract(t, '$.charger_phases[*]') END AS items
  FROM j
),
e AS (
  SELECT *,
    list_transform(items, lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN {{
        'id': {_int_value('x', '$.id')},
        'temperature': {_int_value('x', '$.temperature')},
        'ac_current_rms': {_int_value('x', '$.ac_current_rms')},
        'ac_voltage_rms': {_int_value('x', '$.ac_voltage_rms')}
      }} END) AS phases_v,
    len(list_filter(items, lambda x: json_type(x) NOT IN ('OBJECT', 'NULL')
        OR {_int_bad('x', '$.id')} OR {_int_bad('x', '$.temperature')}
        OR {_int_bad('x', '$.ac_current_rms')} OR {_int_bad('x', '$.ac_voltage_rms')})) AS bad_items
  FROM k
),
parsed AS (
  SELECT source_file, line_no, line,
    CASE WHEN is_obj THEN {_int_value('t', '$.id')} END AS id,
    CASE WHEN is_obj THEN {_int_value('t', '$.charger_id')} END AS charger_id,
    phases_v AS charger_phases,
    CASE WHEN is_obj THEN {_int_value('t', '$.charger_timestamp')} END AS charger_timestamp,
    CASE WHEN is_obj AND {_SERVER_OK} THEN json_extract_string(t, '$.server_timestamp')::TIMESTAMPTZ END
      AS server_timestamp,
    CASE
      WHEN NOT is_obj THEN 'not_json'
      WHEN {_int_bad('t', '$.id')} OR {_int_bad('t', '$.charger_id')} OR {_int_bad('t', '$.charger_timestamp')}
        OR ({_present('t', '$.server_timestamp')} AND NOT {_SERVER_OK})
        OR ({_present('t', '$.charger_phases')} AND json_type(t, '$.charger_phases') <> 'ARRAY')
        OR coalesce(bad_items, 0) > 0 THEN 'bad_type'
      WHEN NOT {_present('t', '$.id')} OR NOT {_present('t', '$.charger_id')}
        OR NOT {_present('t', '$.charger_timestamp')} OR NOT {_present('t', '$.server_timestamp')}
        THEN 'missing_required'
    END AS reason
  FROM e
)"""

SCAN_SESSIONS_JSON = (
    "WITH"
    + _SESSION_PARSE
    + """
SELECT source_file, line_no, id, charger_id, user_id, energy, total_cost, start_time, end_time FROM parsed
"""
)

SCAN_STATUS_JSON = (
    "WITH"
    + _STATUS_PARSE
    + """
SELECT source_file, line_no, id, charger_id, charger_phases, charger_timestamp, server_timestamp FROM parsed
"""
)

SESSION_FEED_QUARANTINE = (
    "WITH" + _SESSION_PARSE + "\nSELECT source_file, line_no, line, reason FROM parsed WHERE reason IS NOT NULL\n"
)

STATUS_FEED_QUARANTINE = (
    "WITH" + _STATUS_PARSE + "\nSELECT source_file, line_no, line, reason FROM parsed WHERE reason IS NOT NULL\n"
)

_UPSERTED = (
    _SESSION_PARSE
    + """,
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_no DESC) AS rn
    FROM parsed WHERE reason IS NULL
  ) WHERE rn = 1
),
upserted AS (
  SELECT * FROM charge_sessions s
  WHERE s.id IS NULL OR s.id NOT IN (SELECT id FROM latest)
  UNION ALL
  SELECT id, charger_id, user_id, energy, total_cost, start_time, end_time FROM latest
)"""
)

_MERGED = (
    _STATUS_PARSE
    + """,
latest_reports AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_no DESC) AS rn
    FROM parsed WHERE reason IS NULL
  ) WHERE rn = 1
),
merged AS (
  SELECT * FROM charger_status
  UNION ALL
  SELECT id, charger_id, charger_phases, charger_timestamp, server_timestamp FROM latest_reports
  WHERE id NOT IN (SELECT id FROM charger_status)
)"""
)

UPSERT_SESSIONS_FROM_FEED = "WITH" + _UPSERTED + "\nSELECT * FROM upserted\n"

MERGE_STATUS_FEED = "WITH" + _MERGED + "\nSELECT * FROM merged\n"

SESSION_FEED_STREAM_UPSERT = UPSERT_SESSIONS_FROM_FEED

STATUS_FEED_STREAM_INGEST = MERGE_STATUS_FEED

REFRESH_PROFILES_AFTER_FEED = (
    "WITH"
    + _UPSERTED
    + ","
    + _MERGED.replace("\nf AS (", "\nsf AS (", 1)
    .replace("FROM f\n", "FROM sf\n", 1)
    .replace("\nj AS (", "\nsj AS (", 1)
    .replace("FROM j\n", "FROM sj\n", 1)
    .replace("\nk AS (", "\nsk AS (", 1)
    .replace("FROM k\n", "FROM sk\n", 1)
    .replace("\ne AS (", "\nse AS (", 1)
    .replace("FROM e\n", "FROM se\n", 1)
    .replace("\nparsed AS (", "\nsparsed AS (", 1)
    .replace("FROM parsed WHERE", "FROM sparsed WHERE", 1)
    + ","
    + _PHASE_ROWS.replace("FROM charge_sessions", "FROM upserted", 1).replace(
        "JOIN charger_status t", "JOIN merged t", 1
    )
    + "\nSELECT *, end_time - start_time AS session_time FROM phase_rows\n"
)

# --- streams: the final state equals a batch statement -------------------------------

STREAM_SESSION_PROFILES = SESSION_PROFILES

STREAM_BIG_CHANGES = BIG_CHANGES_REPORT

_ELEMENTS = """
els AS (
  SELECT id, charger_id, charger_timestamp, server_timestamp, unnest(charger_phases) AS p FROM charger_status
),
flat AS (
  SELECT id, charger_id, charger_timestamp, p.id AS phase_id, p.temperature AS temperature,
         p.ac_current_rms AS ac_current_rms, p.ac_voltage_rms AS ac_voltage_rms
  FROM els
)"""

STREAM_CHARGER_WINDOW_STATS = (
    "WITH"
    + _ELEMENTS
    + """
SELECT charger_id, (floor(charger_timestamp / 900) * 900)::BIGINT AS window_start, phase_id,
       count(*) AS n_readings,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature,
       avg(ac_current_rms) AS avg_ac_current_rms, max(ac_current_rms) AS max_ac_current_rms,
       min(ac_current_rms) AS min_ac_current_rms,
       avg(ac_voltage_rms) AS avg_ac_voltage_rms, max(ac_voltage_rms) AS max_ac_voltage_rms,
       min(ac_voltage_rms) AS min_ac_voltage_rms
FROM flat GROUP BY ALL
"""
)

STREAM_CHARGER_LATEST_STATUS = """
SELECT charger_id, id, charger_timestamp, server_timestamp, len(charger_phases)::INTEGER AS n_phases
FROM (
  SELECT *, row_number() OVER (PARTITION BY charger_id ORDER BY charger_timestamp DESC, id DESC) AS rn
  FROM charger_status
) WHERE rn = 1
"""

STREAM_READING_CHANGES = """
WITH r AS (
  SELECT id, any_value(charger_id) AS charger_id, any_value(charger_timestamp) AS charger_timestamp,
         any_value(charger_phases) AS phases
  FROM charger_status GROUP BY id
),
els AS (SELECT id, charger_id, charger_timestamp, unnest(phases) AS p FROM r),
v AS (
  SELECT id, charger_id, p.id AS phase_id, charger_timestamp, 'temperature' AS measure, p.temperature AS value FROM els
  UNION ALL SELECT id, charger_id, p.id, charger_timestamp, 'ac_current_rms', p.ac_current_rms FROM els
  UNION ALL SELECT id, charger_id, p.id, charger_timestamp, 'ac_voltage_rms', p.ac_voltage_rms FROM els
),
paired AS (
  SELECT *, lag(value) OVER (PARTITION BY charger_id, phase_id, measure
                             ORDER BY charger_timestamp, id, value NULLS FIRST) AS previous_value
  FROM v
)
SELECT id, charger_id, phase_id, charger_timestamp, value, previous_value, measure
FROM paired
WHERE previous_value IS NOT NULL AND abs(1.0 - previous_value::DOUBLE / NULLIF(value, 0)::DOUBLE) > 0.1
"""

STREAM_READING_CHANGES_WATERMARK = STREAM_READING_CHANGES.replace(
    "FROM charger_status",
    "FROM (FROM charger_status WHERE epoch_us(server_timestamp) - charger_timestamp * 1000000 <= 7200000000)",
)

CHARGER_HEALTH = """
WITH r AS (
  SELECT id, any_value(charger_id) AS charger_id, any_value(charger_timestamp) AS ts,
         any_value(server_timestamp) AS st, any_value(charger_phases) AS phases
  FROM charger_status GROUP BY id
),
base AS (
  SELECT charger_id, count(*) AS n_reports,
         count(*) FILTER (WHERE epoch_us(st) / 1000000.0 - ts > 600) AS n_late,
         count(*) FILTER (WHERE ts > floor(epoch_us(st) / 1000000)) AS n_clock_ahead
  FROM r GROUP BY charger_id
),
steps AS (
  SELECT charger_id, ts, lag(ts) OVER (PARTITION BY charger_id ORDER BY ts, id) AS prev_ts FROM r
),
gaps AS (
  SELECT charger_id, count(*) AS n_gaps, max(ts - prev_ts) AS longest_gap
  FROM steps WHERE prev_ts IS NOT NULL AND ts - prev_ts > 3600 GROUP BY charger_id
),
els AS (SELECT id, charger_id, ts, unnest(phases) AS p FROM r),
v AS (
  SELECT id, charger_id, p.id AS phase_id, 'temperature' AS measure, ts, p.temperature AS value FROM els
  UNION ALL SELECT id, charger_id, p.id, 'ac_current_rms', ts, p.ac_current_rms FROM els
  UNION ALL SELECT id, charger_id, p.id, 'ac_voltage_rms', ts, p.ac_voltage_rms FROM els
),
stats AS (
  SELECT charger_id, phase_id, measure, avg(value) AS mean, stddev_pop(value) AS deviation
  FROM v WHERE charger_id IS NOT NULL GROUP BY ALL
),
outliers AS (
  SELECT v.charger_id, count(*) AS n_outliers
  FROM v JOIN stats s ON v.charger_id = s.charger_id AND v.phase_id IS NOT DISTINCT FROM s.phase_id
                     AND v.measure = s.measure
  WHERE s.deviation > 0 AND v.value IS NOT NULL AND abs(v.value - s.mean) > 3 * s.deviation
  GROUP BY v.charger_id
),
paired AS (
  SELECT *, lag(value) OVER (PARTITION BY charger_id, phase_id, measure
                             ORDER BY ts, id, value NULLS FIRST) AS previous_value
  FROM v
),
jumps AS (
  SELECT charger_id, count(*) AS n_compared,
         count(*) FILTER (WHERE abs(1.0 - previous_value::DOUBLE / NULLIF(value, 0)::DOUBLE) > 0.1) AS n_jumps
  FROM paired WHERE previous_value IS NOT NULL GROUP BY charger_id
)
SELECT b.charger_id, b.n_reports, coalesce(g.n_gaps, 0) AS n_gaps, g.longest_gap, b.n_late, b.n_clock_ahead,
       coalesce(o.n_outliers, 0) AS n_outliers, coalesce(j.n_jumps, 0) AS n_jumps,
       j.n_jumps::DOUBLE / j.n_compared AS jump_rate
FROM base b
LEFT JOIN gaps g ON b.charger_id IS NOT DISTINCT FROM g.charger_id
LEFT JOIN outliers o ON b.charger_id IS NOT DISTINCT FROM o.charger_id
LEFT JOIN jumps j ON b.charger_id IS NOT DISTINCT FROM j.charger_id
"""

SESSION_ENERGY_PER_PHASE = (
    "WITH"
    + _MATCHED
    + """,
seconds AS (
  SELECT id, charger_id, energy, start_time, end_time, phase_id, charger_timestamp AS t,
         avg(ac_current_rms::DOUBLE * ac_voltage_rms) AS p
  FROM readings GROUP BY ALL
),
steps AS (
  SELECT *, lag(t) OVER w AS t0, lag(p) OVER w AS p0, lead(t) OVER w AS t1
  FROM seconds WHERE p IS NOT NULL
  WINDOW w AS (PARTITION BY id, charger_id, energy, start_time, end_time, phase_id ORDER BY t)
),
delivered AS (
  SELECT id, charger_id, energy, start_time, end_time, phase_id,
         sum(CASE WHEN t0 IS NULL THEN (t - start_time) * p ELSE (t - t0) * (p + p0) / 2 END
             + CASE WHEN t1 IS NULL THEN (end_time - t) * p ELSE 0 END) / 3600 AS phase_energy
  FROM steps GROUP BY ALL
  UNION ALL
  SELECT id, charger_id, energy, start_time, end_time, phase_id, NULL
  FROM seconds GROUP BY ALL HAVING count(p) = 0
),
summed AS (
  SELECT *, sum(phase_energy) OVER (PARTITION BY id, charger_id, energy, start_time, end_time) AS session_energy
  FROM delivered
)
SELECT *, energy / NULLIF(session_energy, 0) AS reported_ratio FROM summed
"""
)

PROFILE_CHANGES_AFTER_FEED = f"""
WITH before AS ({SESSION_PROFILES}), after AS ({REFRESH_PROFILES_AFTER_FEED})
SELECT coalesce(b.id, a.id) AS id, coalesce(b.charger_id, a.charger_id) AS charger_id,
       coalesce(b.energy, a.energy) AS energy, coalesce(b.start_time, a.start_time) AS start_time,
       coalesce(b.end_time, a.end_time) AS end_time, coalesce(b.phase_id, a.phase_id) AS phase_id,
       CASE WHEN b.start_time IS NULL THEN 'added' WHEN a.start_time IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(len(b.temperature), 0) AS points_before, coalesce(len(a.temperature), 0) AS points_after
FROM before b FULL JOIN after a
  ON b.id IS NOT DISTINCT FROM a.id AND b.charger_id IS NOT DISTINCT FROM a.charger_id
 AND b.energy IS NOT DISTINCT FROM a.energy AND b.start_time = a.start_time AND b.end_time = a.end_time
 AND b.phase_id IS NOT DISTINCT FROM a.phase_id
WHERE b.temperature IS DISTINCT FROM a.temperature OR b.ac_current_rms IS DISTINCT FROM a.ac_current_rms
   OR b.ac_voltage_rms IS DISTINCT FROM a.ac_voltage_rms
"""

_REPORTS = """
reports AS (
  SELECT id, any_value(charger_id) AS charger_id, any_value(charger_timestamp) AS t,
         any_value(server_timestamp) AS server_timestamp, any_value(charger_phases) AS phases
  FROM charger_status GROUP BY id
),
elements AS (SELECT id, charger_id, t, unnest(phases) AS e FROM reports)"""

NETWORK_LOAD_CURVE = (
    "WITH"
    + _REPORTS
    + """,
phase_power AS (
  SELECT id, charger_id, t, e.id AS phase_id, avg(e.ac_current_rms::DOUBLE * e.ac_voltage_rms) AS p
  FROM elements WHERE e.ac_current_rms IS NOT NULL AND e.ac_voltage_rms IS NOT NULL GROUP BY ALL
),
report_power AS (SELECT id, charger_id, t, sum(p) AS p FROM phase_power GROUP BY id, charger_id, t),
seconds AS (SELECT charger_id, t, avg(p) AS p FROM report_power GROUP BY charger_id, t),
spans AS (
  SELECT *, lag(t) OVER (PARTITION BY charger_id ORDER BY t) AS t0,
         lag(p) OVER (PARTITION BY charger_id ORDER BY t) AS p0 FROM seconds
),
windows AS (
  SELECT *, unnest(range(t0 - t0 % 900, t, 900)) AS window_start FROM spans WHERE t - t0 <= 3600
),
parts AS (
  SELECT *, greatest(t0, window_start) AS a, least(t, window_start + 900) AS b FROM windows
),
energies AS (
  SELECT window_start, charger_id,
         sum((b - a) * ((p0 + (p - p0) * (a - t0) / (t - t0)) + (p0 + (p - p0) * (b - t0) / (t - t0))) / 2) AS energy
  FROM parts GROUP BY ALL
)
SELECT window_start, sum(energy) / 900 AS avg_power, count(*) FILTER (WHERE energy > 0) AS n_chargers
FROM energies GROUP BY window_start
"""
)

UNRECORDED_CHARGING = (
    "WITH"
    + _REPORTS
    + """,
marked AS (
  SELECT charger_id, t, id, list_max([e.ac_current_rms FOR e IN phases]) AS current,
         EXISTS (SELECT 1 FROM charge_sessions s WHERE s.charger_id IS NOT DISTINCT FROM r.charger_id
                 AND r.t >= s.start_time AND r.t <= s.end_time) AS recorded
  FROM reports r
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE recorded) OVER (PARTITION BY charger_id ORDER BY t) AS n_recorded FROM marked
),
charging AS (
  SELECT *, lag(t) OVER w AS before, lag(n_recorded) OVER w AS recorded_before
  FROM numbered WHERE NOT recorded AND current > 0
  WINDOW w AS (PARTITION BY charger_id ORDER BY t, id)
),
stretches AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR t - before > 3600 OR n_recorded > recorded_before)
            OVER (PARTITION BY charger_id ORDER BY t, id) AS stretch
  FROM charging
)
SELECT charger_id, min(t) AS stretch_start, max(t) AS stretch_end, count(*) AS n_reports, max(current) AS max_current
FROM stretches GROUP BY charger_id, stretch
"""
)

CORRECT_CHARGER_CLOCKS = (
    "WITH"
    + _REPORTS
    + """,
offsets AS (
  SELECT charger_id, quantile_disc(floor(epoch_us(server_timestamp) / 1000000)::BIGINT - t, 0.5) AS clock_offset
  FROM reports GROUP BY charger_id
)
SELECT s.*, o.clock_offset,
       s.charger_timestamp + CASE WHEN abs(o.clock_offset) > 600 THEN o.clock_offset ELSE 0 END AS corrected_timestamp
FROM charger_status s LEFT JOIN offsets o ON s.charger_id IS NOT DISTINCT FROM o.charger_id
"""
)

TEMPERATURE_AGAINST_LOAD = (
    "WITH"
    + _REPORTS
    + """,
readings AS (
  SELECT charger_id, e.id AS phase_id, e.temperature AS temperature,
         avg(e.temperature) OVER (PARTITION BY e.ac_current_rms) AS usual
  FROM elements WHERE e.temperature IS NOT NULL AND e.ac_current_rms IS NOT NULL
)
SELECT charger_id, phase_id, count(*) AS n_readings, avg(temperature) AS avg_temperature,
       avg(usual) AS expected_temperature
FROM readings GROUP BY charger_id, phase_id
"""
)

IDLE_AFTER_CHARGING = (
    "WITH"
    + _MATCHED
    + """,
currents AS (SELECT * FROM readings WHERE ac_current_rms IS NOT NULL),
ends AS (
  SELECT *, max(charger_timestamp) FILTER (WHERE ac_current_rms > 0)
            OVER (PARTITION BY id, charger_id, energy, start_time, end_time) AS last_charging
  FROM currents
),
idle AS (
  SELECT id, charger_id, energy, start_time, end_time, last_charging,
         CASE WHEN last_charging IS NULL THEN start_time
              ELSE min(charger_timestamp) FILTER (WHERE charger_timestamp > last_charging) END AS idle_start
  FROM ends GROUP BY id, charger_id, energy, start_time, end_time, last_charging
)
SELECT *, coalesce(end_time - idle_start, 0) AS idle_seconds FROM idle
"""
)

CLOSE_OPEN_SESSIONS = (
    """
WITH still_open AS (
  SELECT DISTINCT id, charger_id, start_time FROM charge_sessions
  WHERE end_time IS NULL AND id IS NOT NULL AND charger_id IS NOT NULL AND start_time IS NOT NULL
    AND id NOT IN (SELECT id FROM charge_sessions WHERE id IS NOT NULL AND end_time IS NOT NULL)
),
spans AS (
  SELECT o.id, o.charger_id, o.start_time, min(s.start_time) AS next_start
  FROM still_open o LEFT JOIN charge_sessions s
    ON s.charger_id = o.charger_id AND s.start_time > o.start_time AND s.id IS DISTINCT FROM o.id
  GROUP BY o.id, o.charger_id, o.start_time
),
estimated AS (
  SELECT p.id, p.charger_id, p.start_time, p.next_start,
         max(t.charger_timestamp) FILTER (WHERE list_max([e.ac_current_rms FOR e IN t.charger_phases]) > 0) AS estimated_end
  FROM spans p LEFT JOIN charger_status t
    ON t.charger_id = p.charger_id AND t.charger_timestamp >= p.start_time
   AND (p.next_start IS NULL OR t.charger_timestamp < p.next_start)
  GROUP BY ALL
),
energies AS ("""
    + SESSION_ENERGY_PER_PHASE.replace(
        "SELECT id, charger_id, energy, start_time, end_time FROM charge_sessions",
        "SELECT id, charger_id, NULL::BIGINT AS energy, start_time, estimated_end AS end_time FROM estimated",
        1,
    )
    + """),
latest AS (SELECT charger_id, max(charger_timestamp) AS t FROM charger_status GROUP BY charger_id)
SELECT e.*, (SELECT max(session_energy) FROM energies g
             WHERE g.id = e.id AND g.charger_id = e.charger_id AND g.start_time = e.start_time) AS estimated_energy,
       l.t <= e.estimated_end AS may_still_run
FROM estimated e LEFT JOIN latest l ON l.charger_id = e.charger_id
"""
)

RECOVER_SESSION_CHARGERS = f"""
WITH stretches AS ({UNRECORDED_CHARGING}),
lost AS (
  SELECT DISTINCT id, start_time, end_time FROM charge_sessions
  WHERE charger_id IS NULL AND id IS NOT NULL AND end_time > start_time
    AND id NOT IN (SELECT id FROM charge_sessions WHERE id IS NOT NULL AND charger_id IS NOT NULL)
),
compared AS (
  SELECT l.id, l.start_time, l.end_time, s.charger_id, s.stretch_start, s.stretch_end,
         abs(s.stretch_start - l.start_time) + abs(s.stretch_end - l.end_time) AS mismatch
  FROM lost l LEFT JOIN stretches s ON s.stretch_start <= l.end_time AND s.stretch_end >= l.start_time
)
SELECT * FROM compared
QUALIFY row_number() OVER (PARTITION BY id, start_time, end_time ORDER BY mismatch, charger_id, stretch_start) = 1
"""

OVERHEATING_ONSET = (
    "WITH"
    + _REPORTS
    + """,
readings AS (
  SELECT charger_id, e.id AS phase_id, t,
         e.temperature - avg(e.temperature) OVER (PARTITION BY e.ac_current_rms) AS excess
  FROM elements WHERE e.temperature IS NOT NULL AND e.ac_current_rms IS NOT NULL
),
centred AS (
  SELECT *, excess - avg(excess) OVER (PARTITION BY charger_id, phase_id) AS c FROM readings
),
seconds AS (
  SELECT charger_id, phase_id, t, count(*) AS n, sum(excess) AS total, sum(c) AS c, sum(c * c) AS squares
  FROM centred GROUP BY ALL
),
sides AS (
  SELECT charger_id, phase_id, t, sum(n) OVER past AS n_before, sum(n) OVER rest AS n_after,
         sum(total) OVER past AS before, sum(total) OVER rest AS after,
         sum(c) OVER past AS c_before, sum(c) OVER rest AS c_after,
         sum(squares) OVER (PARTITION BY charger_id, phase_id) AS unsplit
  FROM seconds
  WINDOW past AS (PARTITION BY charger_id, phase_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         rest AS (PARTITION BY charger_id, phase_id ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
splits AS (
  SELECT *, CASE WHEN unsplit > 1e-12 THEN (c_before ** 2 / n_before + c_after ** 2 / n_after) / unsplit END AS explained
  FROM sides WHERE n_before >= 50 AND n_after >= 50
),
good AS (
  SELECT * FROM splits
  QUALIFY explained IS NULL OR explained >= max(explained) OVER (PARTITION BY charger_id, phase_id) - 1e-9
)
SELECT charger_id, phase_id, t AS shift_time, before / n_before AS excess_before, after / n_after AS excess_after,
       n_before::BIGINT AS n_before, n_after::BIGINT AS n_after, explained
FROM good QUALIFY row_number() OVER (PARTITION BY charger_id, phase_id ORDER BY t) = 1
"""
)

BY_QUERY.update(
    {
        "charger_health": CHARGER_HEALTH,
        "session_energy_per_phase": SESSION_ENERGY_PER_PHASE,
        "network_load_curve": NETWORK_LOAD_CURVE,
        "unrecorded_charging": UNRECORDED_CHARGING,
        "recover_session_chargers": RECOVER_SESSION_CHARGERS,
        "idle_after_charging": IDLE_AFTER_CHARGING,
        "close_open_sessions": CLOSE_OPEN_SESSIONS,
        "overheating_onset": OVERHEATING_ONSET,
        "correct_charger_clocks": CORRECT_CHARGER_CLOCKS,
        "temperature_against_load": TEMPERATURE_AGAINST_LOAD,
        "session_feed_stream_upsert": SESSION_FEED_STREAM_UPSERT,
        "status_feed_stream_ingest": STATUS_FEED_STREAM_INGEST,
        "stream_reading_changes_watermark": STREAM_READING_CHANGES_WATERMARK,
        "reading_changes": STREAM_READING_CHANGES,
    }
)
