"""Command line for the report jobs, for ``spark-submit`` or ``python -m reviewscope``.

    python -m reviewscope summary --reviews PATH --output PATH [--year 2018] [--format json]
    python -m reviewscope layouts --reviews PATH --output PATH --partitions N [--strategy first_char]
    python -m reviewscope cities  --reviews PATH --businesses PATH --output PATH [--top K]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from reviewscope.plans import jobs
from reviewscope.session import build_session


def main(argv=None) -> None:
    """Parse the command line and run one report job."""
    parser = argparse.ArgumentParser(prog="reviewscope")
    sub = parser.add_subparsers(dest="job", required=True)
    summary = sub.add_parser("summary", help="review totals, yearly count, distinct and top users and businesses")
    summary.add_argument("--year", type=int, default=2018)
    layouts = sub.add_parser("layouts", help="default against a chosen partition layout, with timings")
    layouts.add_argument("--partitions", type=int, required=True)
    layouts.add_argument("--strategy", default="first_char", choices=["first_char", "hash", "range"])
    city = sub.add_parser("cities", help="every city's mean rating, best first, as CSV")
    city.add_argument("--businesses", required=True)
    city.add_argument("--top", type=int, default=None, help="keep only the best K cities")
    for p in (summary, layouts, city):
        p.add_argument("--reviews", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--format", default="json", choices=["json", "parquet"])
    args = parser.parse_args(argv)

    existing = SparkSession.getActiveSession()
    spark = build_session()
    if args.job == "summary":
        jobs.review_summary_job(spark, args.reviews, args.output, args.year, fmt=args.format)
    elif args.job == "layouts":
        jobs.layout_comparison_job(spark, args.reviews, args.output, args.partitions, args.strategy, fmt=args.format)
    elif args.top:
        jobs.top_cities_job(spark, args.reviews, args.businesses, args.output, args.top, fmt=args.format)
    else:
        jobs.city_ratings_job(spark, args.reviews, args.businesses, args.output, fmt=args.format)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
