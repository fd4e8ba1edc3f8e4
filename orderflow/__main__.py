"""Command line: run one job over a folder of input tables.

    python -m orderflow <job> <data_dir> [--out DIR] [--result DIR]

``--out`` is the job's output folder (for jobs that write tables); the
returned rows are written as Parquet to ``--result`` when given, else
counted.  ``python -m orderflow replay <input> --out <output>`` runs the
whole batch order service.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderflow import jobs
from orderflow.streaming import jobs as streaming


def _registry() -> dict:
    found = {}
    for module in (jobs, streaming):
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = _registry()
    parser = argparse.ArgumentParser(prog="orderflow")
    parser.add_argument("job", choices=sorted(registry) + ["replay"])
    parser.add_argument("data_dir")
    parser.add_argument("--out", default=None)
    parser.add_argument("--result", default=None)
    parser.add_argument("--failures", action="store_true", help="replay: mark keys that never validate as FAILED")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"orderflow-{args.job}").getOrCreate()
    if args.job == "replay":
        if not args.out:
            parser.error("replay needs --out")
        replay = jobs.run_order_replay(spark, args.data_dir, args.out, failures=args.failures)
        print(f"current keys: {replay.current.count()}")
        return
    fn = registry[args.job]
    kwargs = {}
    if args.out and "out_dir" in inspect.signature(fn).parameters:
        kwargs["out_dir"] = args.out
    df = fn(spark, args.data_dir, **kwargs)
    if args.result:
        df.write.mode("overwrite").parquet(args.result)
    else:
        print(f"{args.job}: {df.count()} rows")


if __name__ == "__main__":
    main()
