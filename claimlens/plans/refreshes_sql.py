"""Reference SQL (DuckDB dialect) for the jobs over ``quarterly_claims``."""

from __future__ import annotations

from claimlens import schemas
from claimlens.plans.claims_sql import claim_measures_sql

_QUARTER = "strftime(landed_at, '%Y') || '-Q' || quarter(landed_at)"
_CURATED = f"""
SELECT * FROM ({claim_measures_sql(f"{_QUARTER} AS quarter, ", "quarterly_claims")}) m
WHERE avg_submitted_charge > 0 AND total_services > 0 AND total_beneficiaries >= 11
"""
_ATTRIBUTES = ", ".join(schemas.PROVIDER_ATTRIBUTES)
_SMALLEST_FIRST = ", ".join(f"{name} NULLS FIRST" for name in schemas.PROVIDER_ATTRIBUTES)

PROVIDER_HISTORY_SQL = f"""
WITH ranked AS (
  SELECT quarter, provider_id, {_ATTRIBUTES},
    row_number() OVER (PARTITION BY quarter, provider_id ORDER BY {_SMALLEST_FIRST}) AS place
  FROM ({_CURATED}) c
), dimension AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY quarter) AS nth,
    row_number() OVER (PARTITION BY provider_id, {_ATTRIBUTES} ORDER BY quarter) AS nth_alike
  FROM ranked WHERE place = 1
), versions AS (
  SELECT provider_id, {_ATTRIBUTES}, min(quarter) AS from_quarter, max(quarter) AS to_quarter
  FROM dimension GROUP BY provider_id, {_ATTRIBUTES}, nth - nth_alike
)
SELECT *, to_quarter = max(to_quarter) OVER (PARTITION BY provider_id) AS is_current FROM versions
"""

_KEY = "provider_id, hcpcs_code, place_of_service"

REFRESH_CHANGE_REPORT_SQL = f"""
WITH landed AS (
  SELECT DISTINCT {_QUARTER} AS quarter, {", ".join(schemas.RAW_NAMES)} FROM quarterly_claims
), quarters AS (
  SELECT quarter, lag(quarter) OVER (ORDER BY quarter) AS previous FROM (SELECT DISTINCT quarter FROM landed) q
), contents AS (
  SELECT quarter, Rndrng_NPI AS provider_id, HCPCS_Cd AS hcpcs_code, Place_Of_Srvc AS place_of_service,
    list_sort(list(CAST(struct_pack({", ".join(f"{n} := {n}" for n in schemas.RAW_NAMES)}) AS VARCHAR))) AS content,
    sum(Tot_Srvcs * Avg_Mdcr_Pymt_Amt) AS payment
  FROM landed GROUP BY ALL
), later AS (
  SELECT c.*, q.previous FROM contents c JOIN quarters q USING (quarter) WHERE q.previous IS NOT NULL
), earlier AS (
  SELECT q.quarter, {_KEY}, content, payment FROM contents c JOIN quarters q ON q.previous = c.quarter
)
SELECT quarter, {_KEY},
  CASE WHEN e.content IS NULL THEN 'added' WHEN l.content IS NULL THEN 'removed' ELSE 'revised' END AS change,
  e.payment AS payment_before, l.payment AS payment_after
FROM later l FULL JOIN earlier e USING (quarter, {_KEY})
WHERE l.content IS DISTINCT FROM e.content
"""

CLAIMS_TREND_BY_QUARTER_SQL = f"""
WITH grouped AS (
  SELECT quarter, provider_type, CAST(count(*) AS BIGINT) AS rows, sum(total_services) AS total_services,
    sum(total_medicare_payment) AS total_payment
  FROM ({_CURATED}) c GROUP BY quarter, provider_type
), quarters AS (
  SELECT quarter, lag(quarter) OVER (ORDER BY quarter) AS previous_quarter FROM (SELECT DISTINCT quarter FROM grouped) q
)
SELECT g.*, q.previous_quarter, b.total_payment AS previous_payment,
  g.total_payment / nullif(b.total_payment, 0) AS growth_factor
FROM grouped g JOIN quarters q USING (quarter)
LEFT JOIN grouped b ON b.quarter = q.previous_quarter AND b.provider_type IS NOT DISTINCT FROM g.provider_type
"""
