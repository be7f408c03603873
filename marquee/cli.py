"""Command line for the scheduled jobs, for use with spark-submit or ``python -m marquee.cli``.

    land     land one gzip TSV dump file as a day's landing of an asset
    refresh  load one day of all four assets and refresh the credit view
    rank     write a ranking as JSON Lines, in rank order
    ingest   ingest the landing files that have arrived, then stop

Every command prints one JSON line describing what it did. The day and
landing time are always arguments, never the wall clock.
"""

from __future__ import annotations

import argparse
import json
import sys

from marquee.assets import ASSETS_BY_NAME
from marquee.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marquee", description="Film catalogue jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    land = sub.add_parser("land", help="land a dump file as a day's landing of an asset")
    land.add_argument("path", help="gzip TSV dump file or folder of files")
    land.add_argument("--asset", required=True, choices=sorted(ASSETS_BY_NAME))
    land.add_argument("--day", required=True, help="the day the dump describes, YYYY-MM-DD")
    land.add_argument("--landed-at", required=True, help="when the file was landed, YYYY-MM-DD HH:MM:SS")
    land.add_argument("--store", required=True, help="landing store folder")
    land.add_argument("--partitions", type=int, default=None, help="spread one large file over this many tasks")

    refresh = sub.add_parser("refresh", help="load a day of all assets and refresh the credit view")
    refresh.add_argument("--root", required=True, help="landed raw tables or landing store")
    refresh.add_argument("--store", required=True, help="folder for table versions")
    refresh.add_argument("--day", default=None, help="default: the latest day every asset has landed")
    refresh.add_argument("--namespace", default="catalogue")

    rank = sub.add_parser("rank", help="write a ranking as JSON Lines in rank order")
    rank.add_argument("--root", required=True, help="the dumps whose published credit view is ranked")
    rank.add_argument("--out", required=True, help="new folder for the JSON Lines files")
    rank.add_argument("--profession", default="actor", choices=["actor", "actress"])
    rank.add_argument("--day", default=None, help="default: the published day")
    rank.add_argument("--namespace", default="catalogue")

    ingest = sub.add_parser("ingest", help="ingest the landing files that have arrived, then stop")
    ingest.add_argument("--incoming", required=True)
    ingest.add_argument("--store", required=True)
    ingest.add_argument("--checkpoint", required=True, help="streaming checkpoint folder (keep it between runs)")
    ingest.add_argument("--format", default="parquet", choices=["parquet", "tsv"])
    ingest.add_argument("--load", default=None, help="also load each complete day, with table versions and reports in this folder")
    ingest.add_argument("--announced", default=None, help="folder of announced line counts, needed to load whole landings only")
    ingest.add_argument("--namespace", default="catalogue")
    return parser


def main(argv: list[str] | None = None, spark=None) -> dict:
    """Run one command; returns (and prints) its summary."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "ingest" and args.load and not args.announced:
        parser.error("--load needs --announced: without line counts, a landing that is still arriving would be loaded")
    spark = spark or build_session(app_name=f"marquee-{args.command}")
    if args.command == "land":
        from marquee.sources import landing

        written = landing.land_dump_file(
            spark, args.path, ASSETS_BY_NAME[args.asset], args.day, args.landed_at, args.store, args.partitions
        )
        out = {"command": "land", "written": [[d.isoformat(), t.isoformat(sep=" ")] for d, t in written]}
    elif args.command == "refresh":
        from marquee.plans import publish

        rows = publish.full_refresh(spark, args.root, args.day, args.store, args.namespace).collect()
        out = {
            "command": "refresh",
            "published": all(r["published"] for r in rows),
            "assets": {r["asset"]: {"rows_loaded": r["rows_loaded"], "passed": r["passed"]} for r in rows},
        }
    elif args.command == "rank":
        from marquee.plans import publish

        ranked = publish.served_json(
            spark, args.root, args.profession, args.day, args.out, namespace=args.namespace
        )
        out = {"command": "rank", "profession": args.profession, "rows": ranked.count(), "out": args.out}
    elif args.load:
        from marquee.streaming import refresh

        folders = (args.incoming, args.store, args.checkpoint, f"{args.load}/reports", f"{args.load}/versions")
        reports = refresh.streamed_refresh(
            spark, *folders, args.namespace, file_format=args.format, announced=args.announced
        )
        days = {r["snapshot_date"].isoformat(): r["published"] for r in reports.collect()}
        # The newest day decides whether the load failed.
        out = {"command": "ingest", "days": days, "published": days[max(days)] if days else None}
    else:
        from marquee.streaming import ingest

        summary = ingest.snapshot_stream_ingest(spark, args.incoming, args.store, args.checkpoint, file_format=args.format)
        out = {"command": "ingest", "days": summary.count()}
    print(json.dumps(out))
    return out


if __name__ == "__main__":
    # A load that published nothing fails, so that a scheduler does not carry on.
    sys.exit(int(main(sys.argv[1:]).get("published") is False))
