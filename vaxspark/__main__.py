"""Command line.

    python -m vaxspark list
    python -m vaxspark run JOB REGISTRY_FOLDER [--out PATH] [--rows N]
    python -m vaxspark stream KIND REGISTRY_FOLDER SOURCE_FOLDER WORK_FOLDER

``stream`` runs one streaming job until stopped, over the files that land in
SOURCE_FOLDER: ``scans`` (sightings to the scan log), ``zones`` (doses to
the live risk map), ``forms`` (submissions routed to their jobs),
``register`` (submissions routed and registered) or ``doses`` (dose requests
applied); the last two change a versioned copy of the registry kept in
WORK_FOLDER. Progress and state live in WORK_FOLDER, so a restart resumes.
"""

from __future__ import annotations

import argparse
import inspect

from vaxspark import jobs
from vaxspark.session import build_session


def available_jobs() -> dict:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vaxspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a registry folder")
    run.add_argument("job")
    run.add_argument("registry")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--master", default=None)
    stream = sub.add_parser("stream", help="run a streaming job until stopped")
    stream.add_argument("kind", choices=["scans", "zones", "forms", "register", "doses"])
    stream.add_argument("registry")
    stream.add_argument("source")
    stream.add_argument("work")
    stream.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "stream":
        run_stream(args)
        return
    known = available_jobs()
    if args.command == "list":
        for name, fn in sorted(known.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in known:
        parser.error(f"unknown job {args.job}; see 'list'")
    spark = build_session(master=args.master)
    result = known[args.job](spark, args.registry)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def run_stream(args) -> None:
    from vaxspark.sources.registry import load
    from vaxspark.sources.store import VersionedRegistry
    from vaxspark.streaming import doses, forms, scans, zones

    spark = build_session(master=args.master)
    work = args.work.rstrip("/")
    ckpt = f"{work}/_checkpoint"
    if args.kind == "scans":
        query = scans.start_scan_resolution(load(spark, args.registry), args.source, f"{work}/scan_log", ckpt,
                                            available_now=False)
    elif args.kind == "zones":
        query = zones.start_zone_map(spark, args.source, f"{work}/map", ckpt, available_now=False)
    elif args.kind == "forms":
        query = forms.start_form_intake(spark, args.source, f"{work}/routed", ckpt, available_now=False)
    elif args.kind == "register":
        store = VersionedRegistry.create(spark, f"{work}/registry", args.registry)
        query = forms.start_registration_stream(spark, store, args.source, ckpt, available_now=False)
    else:
        store = VersionedRegistry.create(spark, f"{work}/registry", args.registry)
        query = doses.start_dose_stream(spark, store, args.source, ckpt, available_now=False)
    query.awaitTermination()


if __name__ == "__main__":
    main()
