"""Command-line entry point, for ``spark-submit`` or ``python -m claimlens``.

    python -m claimlens refresh --data DIR --out DIR [--api URL]
                                                            land, curate and publish, load, train and log
    python -m claimlens publish --data DIR --out DIR        curated, partitioned and star outputs
    python -m claimlens ingest  --data DIR --out DIR [--cap N]
    python -m claimlens report NAME --data DIR --out DIR    one report, written as a new Parquet version

``--data`` is the folder with raw_claims, claim_pages and model_runs;
``--out`` is the output folder on shared storage.
"""

from __future__ import annotations

import argparse
import os
import sys

from claimlens.plans import claims, ingest, modeling, publish, refresh, runs
from claimlens.session import build_session
from claimlens.sources.fetching import http_source
from claimlens.sources.paged_api import read_paged_api
from claimlens.sources.sinks import write_dataset
from claimlens.sources.tables import read_claim_pages

REPORTS = {
    "revenue_by_provider_type": claims.revenue_by_provider_type,
    "revenue_by_state": claims.revenue_by_state,
    "revenue_by_type_and_state": claims.revenue_by_type_and_state,
    "revenue_by_procedure": claims.revenue_by_procedure,
    "top_providers_by_payment": claims.top_providers_by_payment,
    "providers_per_type": claims.providers_per_type,
    "providers_per_state": claims.providers_per_state,
    "drug_vs_nondrug_revenue": claims.drug_vs_nondrug_revenue,
    "payment_ratio_by_provider_type": claims.payment_ratio_by_provider_type,
    "provider_payment_summary": claims.provider_payment_summary,
    "place_of_service_mix": claims.place_of_service_mix,
    "procedure_charge_spread": claims.procedure_charge_spread,
    "charge_histogram": claims.charge_histogram,
    "provider_type_share_by_state": claims.provider_type_share_by_state,
    "charge_to_allowed_by_procedure": claims.charge_to_allowed_by_procedure,
    "standardized_payment_gap_by_state": claims.standardized_payment_gap_by_state,
    "profile_nulls": claims.profile_nulls,
    "profile_stats": claims.profile_stats,
    "profile_text_stats": claims.profile_text_stats,
    "duplicate_raw_rows": claims.duplicate_raw_rows,
    "provider_attribute_conflicts": claims.provider_attribute_conflicts,
    "rejected_rows_by_reason": claims.rejected_rows_by_reason,
    "page_validation_report": ingest.page_validation_report,
    "best_model": runs.best_model,
    "latest_run_per_model": runs.latest_run_per_model,
    "run_history_by_quarter": runs.run_history_by_quarter,
    "r2_trend_by_quarter": runs.r2_trend_by_quarter,
    "ml_results_feed": runs.ml_results_feed,
    "run_duration_outliers": runs.run_duration_outliers,
    "payment_outliers": modeling.payment_outliers,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="claimlens")
    parser.add_argument("job", choices=["refresh", "publish", "ingest", "report"])
    parser.add_argument("name", nargs="?", help="report name, for the report job")
    parser.add_argument("--data", default="", help="folder with the input tables")
    parser.add_argument("--api", help="address of the paged source; for the ingest job also a folder of its pages")
    parser.add_argument("--page-size", type=int, default=5000)
    parser.add_argument("--out", required=True)
    parser.add_argument("--cap", type=int, default=None)
    args = parser.parse_args(argv)

    spark = build_session("claimlens-" + args.job)
    if args.job == "refresh":
        source = http_source(args.api, args.page_size, args.cap) if args.api else None
        for row in refresh.full_refresh(spark, args.data, args.out, source).collect():
            print(f"{row.stage}: {row.status}, {row.rows} rows")
        failed = [row for row in refresh.stage_report(spark, args.out).collect() if row.status == "failed"]
        if failed:
            spark.stop()
            sys.exit("\n".join(f"{row.stage} failed after {row.tries} tries: {row.error}" for row in failed))
    elif args.job == "publish":
        rows = publish.curate_and_publish(spark, args.data, args.out).count()
        print(f"published {rows} curated rows")
    elif args.job == "ingest":
        if args.api:
            pages = read_paged_api(spark, args.api, args.page_size, args.cap)
        else:
            pages = read_claim_pages(spark, args.data)
        rows = ingest.ingest_pages(spark, pages, args.out, cap=args.cap).count()
        print(f"landed {rows} records")
    else:
        if args.name not in REPORTS:
            parser.error(f"unknown report {args.name!r}; one of: {', '.join(sorted(REPORTS))}")
        path = write_dataset(REPORTS[args.name](spark, args.data), os.path.join(args.out, args.name))
        print(f"wrote {path}")
    spark.stop()


if __name__ == "__main__":
    main()
