"""Reference SQL (DuckDB dialect) for the training data and the split, over ``raw_claims``."""

from __future__ import annotations

from claimlens.plans.claims_sql import FACT_CLAIMS_SQL

TRAINING_SET_SQL = f"""
SELECT total_services, total_beneficiaries, avg_submitted_charge, avg_medicare_payment
FROM ({FACT_CLAIMS_SQL}) f WHERE avg_medicare_payment > 0 AND NOT isnan(avg_medicare_payment)
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT provider_id, hcpcs_code, total_services, total_beneficiaries, avg_submitted_charge, avg_medicare_payment,
  CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', CAST(provider_id AS VARCHAR), hcpcs_code, '42')), 1, 8))
    AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split
FROM ({FACT_CLAIMS_SQL}) f WHERE avg_medicare_payment > 0 AND NOT isnan(avg_medicare_payment)
"""
