"""Run the ratings job: ``spark-submit run_job.py INPUT OUTPUT [--version V] [--dry-run]``."""

from __future__ import annotations

import argparse

from reelstats.plans import batch_job
from reelstats.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(description="Derive movie_ratings and top_movies from movies.dat and ratings.dat.")
    parser.add_argument("input", help="folder with movies.dat and ratings.dat")
    parser.add_argument("output", help="folder for the two datasets")
    parser.add_argument("--version", help="suffix of the datasets' names; the UTC time if left out")
    parser.add_argument("--dry-run", action="store_true", help="only report the columns of both outputs")
    args = parser.parse_args()
    spark = build_session()
    if args.dry_run:
        batch_job.output_schema(spark, args.input).show(truncate=False)
    else:
        for name, path in batch_job.run(spark, args.input, args.output, args.version).items():
            print(f"{name}: {path}")
    spark.stop()


if __name__ == "__main__":
    main()
