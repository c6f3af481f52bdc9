"""Reference SQL (DuckDB dialect) for the page ingest and its validation report, over ``claim_pages``."""

from __future__ import annotations

from claimlens import schemas
from claimlens.plans.claims_sql import claim_measures_sql

_DUCK_TYPES = {"LongType()": "BIGINT", "DoubleType()": "DOUBLE"}

_USABLE = "status_code = 200 AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY', false)"


def _typed(name: str, dtype) -> str:
    text = f"nullif(r->>'{name}', '')"
    duck = _DUCK_TYPES.get(repr(dtype))
    return f"TRY_CAST({text} AS {duck}) AS {name}" if duck else f"{text} AS {name}"


INGEST_CLAIM_PAGES_SQL = f"""
WITH latest AS (
  SELECT request_offset, arg_max(body, fetched_at) AS body FROM claim_pages WHERE {_USABLE} GROUP BY request_offset
), recs AS (
  SELECT request_offset, unnest(CAST(body AS JSON[])) AS r,
    unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
  FROM latest
)
SELECT request_offset + i AS record_offset,
  {", ".join(_typed(n, t) for n, t in schemas.RAW_COLUMNS)}
FROM recs
"""

PAGE_VALIDATION_REPORT_SQL = f"""
SELECT request_offset, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed,
  bool_or(ok) AS usable, CAST(arg_max(n, fetched_at) FILTER (WHERE ok) AS BIGINT) AS records,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (
  SELECT *, {_USABLE} AS ok, CASE WHEN {_USABLE} THEN json_array_length(body) END AS n FROM claim_pages
) p GROUP BY request_offset
"""

STREAM_CURATE_LANDED_SQL = f"""
WITH landed AS ({INGEST_CLAIM_PAGES_SQL})
SELECT * FROM ({claim_measures_sql("record_offset, ", "landed")}) m
WHERE avg_submitted_charge > 0 AND total_services > 0 AND total_beneficiaries >= 11
"""

FULL_REFRESH_SQL = f"""
WITH landed AS ({INGEST_CLAIM_PAGES_SQL}), curated AS ({STREAM_CURATE_LANDED_SQL})
SELECT 'ingest' AS stage, 1 AS position, 'succeeded' AS status, (SELECT CAST(count(*) AS BIGINT) FROM landed) AS rows
UNION ALL SELECT 'curate', 2, 'succeeded', (SELECT CAST(count(*) AS BIGINT) FROM curated)
UNION ALL SELECT 'load', 3, 'succeeded', (SELECT CAST(count(*) AS BIGINT) FROM curated)
UNION ALL SELECT 'train', 4, 'succeeded', CAST(3 AS BIGINT)
"""

# A refresh stopped after curation and started again runs the last two stages.
REFRESH_RESTART_AFTER_FAILURE_SQL = f"SELECT * FROM ({FULL_REFRESH_SQL}) r WHERE position >= 3"

# The source answers with an offset's responses one after the other, so the earliest usable one is landed.
FETCH_CLAIMS_FROM_SOURCE_SQL = INGEST_CLAIM_PAGES_SQL.replace("arg_max(body", "arg_min(body")

_NUMBERS = ", ".join(f"('{n}', '{_DUCK_TYPES[repr(t)]}')" for n, t in schemas.RAW_COLUMNS if repr(t) in _DUCK_TYPES)
_DECLARED = ", ".join(f"('{n}')" for n in schemas.RAW_NAMES)

SOURCE_FIELD_REPORT_SQL = f"""
WITH latest AS (
  SELECT request_offset, arg_max(body, fetched_at) AS body FROM claim_pages WHERE {_USABLE} GROUP BY request_offset
), records AS (
  SELECT row_number() OVER () AS id, r FROM (SELECT unnest(CAST(body AS JSON[])) AS r FROM latest) x
), keys AS (
  SELECT id, r, unnest(json_keys(r)) AS field FROM records WHERE json_type(r) = 'OBJECT'
), held AS (
  SELECT field, json_extract_string(r, '$."' || field || '"') AS value FROM keys
), judged AS (
  SELECT field, coalesce(value, '') = '' AS empty, coalesce(value, '') <> '' AND CASE kind
    WHEN 'BIGINT' THEN TRY_CAST(value AS BIGINT) IS NULL WHEN 'DOUBLE' THEN TRY_CAST(value AS DOUBLE) IS NULL ELSE false
  END AS unparsable
  FROM held LEFT JOIN (VALUES {_NUMBERS}) k(field, kind) USING (field)
), counts AS (
  SELECT field, count(*) AS held, count(*) FILTER (WHERE empty) AS empty, count(*) FILTER (WHERE unparsable) AS unparsable
  FROM judged GROUP BY field
)
SELECT field, d.name IS NOT NULL AS declared, CAST((SELECT count(*) FROM records) - coalesce(held, 0) AS BIGINT) AS missing,
  CAST(coalesce(empty, 0) AS BIGINT) AS empty, CAST(coalesce(unparsable, 0) AS BIGINT) AS unparsable,
  CAST(coalesce(held - empty - unparsable, 0) AS BIGINT) AS filled
FROM counts FULL JOIN (SELECT name, name AS field FROM (VALUES {_DECLARED}) n(name)) d USING (field)
"""
