"""Run one job from the command line.

    python -m surveyframe usage_share_report /data/survey --out /shared/results/usage

The job name is any public job of ``surveyframe.plans`` or
``surveyframe.streaming`` (``module.name`` also works); the folder holds the
survey tables.  With ``--out`` the result is stored as a new version of a
Parquet table at that path; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = [
    "surveyframe.plans.building",
    "surveyframe.plans.household",
    "surveyframe.plans.health",
    "surveyframe.plans.batting",
    "surveyframe.plans.trees",
    "surveyframe.plans.adhoc",
    "surveyframe.streaming.household",
]


def find_job(name: str):
    """The job function called ``name`` (or ``module.name``)."""
    if "." in name:
        module, func = name.rsplit(".", 1)
        candidates = [m for m in MODULES if m.endswith("." + module)]
    else:
        func, candidates = name, MODULES
    for module in candidates:
        fn = getattr(importlib.import_module(module), func, None)
        if fn is not None and not func.startswith("_") and inspect.isfunction(fn):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "sf_dir"]:
                return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None, spark=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m surveyframe", description="Run one survey job.")
    parser.add_argument("job", help="job name, e.g. usage_share_report or household.tv_count_by_wave")
    parser.add_argument("data", help="folder holding the survey tables (<table>.parquet)")
    parser.add_argument("--out", help="write the result as Parquet to this path, where nothing may be yet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if spark is None:
        from surveyframe.session import build_session

        spark = build_session()
    result = job(spark, args.data)
    if args.out:
        result.write.parquet(args.out)
        print(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
