"""Command-line entry, for spark-submit or `python -m lablake`.

  refresh       ingest a landing folder, curate the raw zone, rebuild the service tables
  ingest        ingest a landing folder into the raw zone only
  stream-ingest ingest new landing files incrementally (resumes from its checkpoint)
  query         run a packaged query (module:function of lablake.plans or lablake.streaming)
                over a folder of tables and write its rows as Parquet
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from lablake.plans.params import AS_OF_YEAR
from lablake.session import build_session, qualified


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lablake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "ingest", "stream-ingest"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True, help="landing folder (lake root)")
        p.add_argument("--lake", required=True, help="output lake folder")
        p.add_argument("--load-date", type=_date, default=dt.date.today(), help="load date stamped on rows")
        if name == "refresh":
            p.add_argument("--as-of-year", type=int, default=AS_OF_YEAR)
            p.add_argument("--curate-scope", choices=("all", "ingested"), default="all",
                           help="re-curate the whole raw zone or only the deliveries loaded now")
    q = sub.add_parser("query")
    q.add_argument("target", help="e.g. reports:pcr_episodes or streaming.jobs:stream_quality_monitor")
    q.add_argument("--folder", required=True, help="folder holding <table>.parquet files")
    q.add_argument("--out", required=True, help="Parquet folder for the result")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"lablake-{args.command}")
    if args.command == "query":
        module, func = args.target.split(":")
        package = "lablake" if module.startswith("streaming") else "lablake.plans"
        fn = getattr(importlib.import_module(f"{package}.{module}"), func)
        fn(spark, args.folder).write.mode("overwrite").parquet(args.out)
        return
    root = qualified(spark, args.landing)
    if args.command == "refresh":
        from lablake.plans.lake import refresh_lake
        from lablake.sources.landing import read_landing
        refresh_lake(spark, read_landing(spark, root), args.lake, args.load_date, args.as_of_year, root,
                     args.curate_scope)
    elif args.command == "ingest":
        from lablake.plans.ingest import ingest_archives
        from lablake.sources.landing import read_landing
        ingest_archives(read_landing(spark, root), args.lake, args.load_date, root)
    else:
        from lablake.streaming.jobs import stream_ingest
        from lablake.streaming.runner import landing_stream
        stream_ingest(landing_stream(spark, root), args.lake, f"{args.lake}/_checkpoint", args.load_date, root)


if __name__ == "__main__":
    main()
