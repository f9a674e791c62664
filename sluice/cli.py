"""Run one query of ``sluice.plans.runs`` over a folder of input tables and print its rows.

    python -m sluice.cli csv_to_table /data/draws --checkpoint-dir hdfs:///shared/checkpoints --show 20

With ``--master`` the session is local (development); otherwise the session
comes from ``spark-submit``. Work folders go under ``spark.checkpoint.dir``,
which ``--checkpoint-dir`` sets when the session does not name one.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sluice.plans import runs


def query_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if fn.__module__ == runs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters.values())
            required_rest = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and not required_rest:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sluice.cli", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=query_names())
    parser.add_argument("folder", help="folder holding draw_lines.parquet, topic_messages.parquet, ...")
    parser.add_argument("--checkpoint-dir", help="shared folder for run folders and checkpoints, if the session names none")
    parser.add_argument("--master", help="run locally, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    if args.master:
        from sluice.session import local_session

        cores = int(args.master.strip("local[]*") or 8)
        spark = local_session("sluice-cli", cores=cores, checkpoint_dir=args.checkpoint_dir)
    else:
        spark = SparkSession.builder.appName(f"sluice-{args.query}").getOrCreate()
        if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    df = getattr(runs, args.query)(spark, args.folder)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
