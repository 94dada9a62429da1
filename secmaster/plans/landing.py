"""Jobs over the landing listing of a data folder.

The listing table ``landing_files`` is one row per file of the landing
folders. Delivery rules live in :mod:`secmaster.operators.landing`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secmaster.operators import landing as L
from secmaster.sources.tables import read_table

# Run date used when a caller gives none.
DEFAULT_RUN_DATE = "2024-06-30"

_CORE = "('EANORGANIZATION'), ('EANINSTRUMENT'), ('EANQUOTE'), ('EANFMMIDENTIFIER'), ('EANFMMSOURCENAME')"

SELECT_DAILY_FILES_SQL = f"""
SELECT w.t AS table_name, f.path, f.folder, f.name, f.size
FROM landing_files f JOIN (VALUES {_CORE}) w(t) ON starts_with(f.name, w.t || '_20240630')
"""

READY_ARCHIVES_SQL = f"""
SELECT f.folder, w.t AS table_name, DATE '2024-06-30' AS run_date,
       min(CASE WHEN ends_with(f.name, 'zip') THEN f.name END) AS archive
FROM landing_files f JOIN (VALUES {_CORE}) w(t) ON starts_with(f.name, w.t || '_20240630')
GROUP BY f.folder, w.t
HAVING bool_or(ends_with(f.name, 'txt')) AND archive IS NOT NULL
"""

MISSING_DELIVERIES_SQL = f"""
WITH pairs AS (SELECT DISTINCT f.folder, w.t FROM landing_files f, (VALUES {_CORE}) w(t)),
present AS (SELECT DISTINCT f.folder, w.t FROM landing_files f
            JOIN (VALUES {_CORE}) w(t) ON starts_with(f.name, w.t || '_20240630'))
SELECT p.folder, p.t AS table_name,
       coalesce((SELECT list_sort(list(f.name)) FROM landing_files f
                 WHERE f.folder = p.folder AND starts_with(f.name, p.t || '_')), []) AS other_files
FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM present r WHERE r.folder = p.folder AND r.t = p.t)
"""

_NAMED = """
SELECT *, regexp_extract(name, '^(.*?)_([0-9]{8})_', 1) AS table_name,
       try_strptime(regexp_extract(name, '^(.*?)_([0-9]{8})_', 2), '%Y%m%d')::DATE AS run_date
FROM landing_files WHERE regexp_matches(name, '^(.*?)_([0-9]{8})_')
"""

DELIVERY_COMPLETENESS_SQL = f"""
WITH named AS ({_NAMED}),
grid AS (SELECT DISTINCT n.folder, n.run_date, w.t FROM named n, (VALUES {_CORE}) w(t)
         WHERE n.run_date IS NOT NULL),
found AS (SELECT folder, run_date, table_name, bool_or(ends_with(name, 'txt')) m,
                 bool_or(ends_with(name, 'zip')) z FROM named GROUP BY ALL)
SELECT g.folder, g.run_date, g.t AS table_name,
       CASE WHEN f.m IS NULL THEN 'missing' WHEN f.m AND f.z THEN 'ready' ELSE 'not_ready' END AS status
FROM grid g LEFT JOIN found f ON f.folder = g.folder AND f.run_date = g.run_date AND f.table_name = g.t
"""

LATE_FILES_SQL = f"""
WITH named AS ({_NAMED})
SELECT path, run_date, modified,
       CAST(date_diff('day', run_date, CAST(timezone('UTC', modified) AS DATE)) AS INTEGER) AS days_late
FROM named
WHERE run_date IS NOT NULL AND CAST(timezone('UTC', modified) AS DATE) > run_date
"""

LANDING_VOLUME_SQL = f"""
WITH named AS ({_NAMED})
SELECT folder, table_name, count(*) AS archives, sum(size) AS total_bytes,
       count(DISTINCT run_date) AS days, min(run_date) AS first_day, max(run_date) AS last_day
FROM named WHERE run_date IS NOT NULL AND ends_with(name, 'zip') GROUP BY folder, table_name
"""

LATEST_READY_DELIVERY_SQL = f"""
WITH named AS ({_NAMED}),
ready AS (SELECT folder, table_name, run_date, min(CASE WHEN ends_with(name, 'zip') THEN name END) AS archive
          FROM named WHERE run_date IS NOT NULL GROUP BY ALL
          HAVING bool_or(ends_with(name, 'txt')) AND archive IS NOT NULL)
SELECT folder, table_name, max(run_date) AS run_date, arg_max(archive, run_date) AS archive
FROM ready GROUP BY folder, table_name
"""

DELIVERY_LATENCY_SQL = f"""
WITH hits AS (
  SELECT f.*, w.t AS table_name, substr(f.name, length(w.t) + 2, 8) AS day_text
  FROM landing_files f JOIN (VALUES {_CORE}) w(t) ON starts_with(f.name, w.t || '_')
  WHERE regexp_matches(substr(f.name, length(w.t) + 2, 8), '^[0-9]{{8}}$')),
ready AS (
  SELECT folder, table_name, day_text,
         min(CASE WHEN ends_with(name, 'zip') THEN name END) AS archive,
         arg_min(CASE WHEN ends_with(name, 'zip') THEN modified END,
                 CASE WHEN ends_with(name, 'zip') THEN name END) AS archive_modified
  FROM hits GROUP BY ALL HAVING bool_or(ends_with(name, 'txt')) AND archive IS NOT NULL)
SELECT folder, table_name, try_strptime(day_text, '%Y%m%d')::DATE AS run_date, archive,
       CAST(floor(epoch_us(archive_modified - (strptime(regexp_extract(archive, '^(.*?)_([0-9]{{8}})_([0-9]{{4}})', 2)
           || regexp_extract(archive, '^(.*?)_([0-9]{{8}})_([0-9]{{4}})', 3), '%Y%m%d%H%M') AT TIME ZONE 'UTC'))
           / 60000000) AS BIGINT) AS delay_minutes
FROM ready
WHERE regexp_matches(archive, '^(.*?)_([0-9]{{8}})_([0-9]{{4}})') AND try_strptime(day_text, '%Y%m%d') IS NOT NULL
"""


def listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The folder's landing listing."""
    return read_table(spark, base_dir, "landing_files")


def select_daily_files_on(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Files of the five core tables delivered on ``run_date``."""
    return L.select_daily_files(listing(spark, base_dir), run_date)


def ready_archives_on(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The archive to load per folder and core table on ``run_date``, where its marker exists."""
    return L.ready_archives(listing(spark, base_dir), run_date)


def missing_deliveries_on(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Core tables with no file on ``run_date``, per folder, with their files of other days."""
    return L.missing_deliveries(listing(spark, base_dir), run_date)


def delivery_completeness_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ready, not_ready or missing for every folder, day and core table."""
    return L.delivery_completeness(listing(spark, base_dir))


def delivery_latency_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes between each ready archive's nominal time and its landing."""
    return L.delivery_latency(listing(spark, base_dir))


def late_files_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files modified on a later UTC day than the date in their name."""
    return L.late_files(listing(spark, base_dir))


def latest_ready_delivery_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest ready day and archive of each table in each folder."""
    return L.latest_ready_delivery(listing(spark, base_dir))


def landing_volume_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive counts, bytes and day span per folder and table."""
    return L.landing_volume(listing(spark, base_dir))
