"""Command line: run one job over a folder of shop tables.

    python -m basketry <job> <source_dir> [--output PATH] [--show N]

<job> is any job of ``basketry.plans`` (for example ``monthly_sales_growth``,
``customer_segmentation`` or ``stream_monthly_net_sales``). The result is
written as Parquet to --output, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import logging
from inspect import signature

from basketry.plans import (
    approx,
    evaluation,
    experiments,
    forecast,
    quality,
    recommendations,
    sales,
    segments,
    streams,
    warehouse,
)
from basketry.session import build_session

MODULES = (sales, quality, experiments, approx, segments, forecast, evaluation, recommendations, warehouse, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                shape = signature(fn)
                needed = [p.name for p in shape.parameters.values() if p.default is p.empty]
                if needed == ["spark", "source_dir"] and shape.return_annotation == "DataFrame":
                    found[name] = fn
    return found


def main(argv=None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(f"basketry-{args.job}", source_dir=args.source_dir)
    result = registry[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
