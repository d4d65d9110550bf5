"""Tying an output folder to the run that fills it.

A job resumes by skipping the steps that its folder already has. That is right only for the same job
on the same input with the same options, so those are recorded, and any other run is refused.
"""

import inspect
import json
from collections.abc import Callable, Mapping
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from clipyard.sources import files
from clipyard.sources.raw import table_path, list_raw_tables
from clipyard.sources.store import TableStore

Options = ParamSpec("Options")


def resumable(job: Callable[Options, DataFrame]) -> Callable[Options, DataFrame]:
    """Make a job raise ``ValueError`` if its ``out_dir`` holds the steps of a different run."""
    signature = inspect.signature(job)

    @wraps(job)
    def guarded(*args: Options.args, **kwargs: Options.kwargs) -> DataFrame:
        call = signature.bind(*args, **kwargs)
        call.apply_defaults()
        options = dict(call.arguments)
        spark, data_dir, out_dir = map(options.pop, ("spark", "data_dir", "out_dir"))
        if out_dir:
            run = {"job": job.__name__, **_describe_input(spark, data_dir), **options}
            _claim_ownership(
                TableStore(spark, out_dir),
                json.loads(json.dumps(run, default=_describe)),
            )
        return job(*args, **kwargs)

    return guarded


def _describe_input(spark: SparkSession, data_dir: str) -> dict[str, Any]:
    sizes = {
        t.name: files.size(spark, table_path(data_dir, t))
        for t in list_raw_tables(spark, data_dir)
    }
    return {"data_dir": files.qualify_path(spark, data_dir), "input sizes": sizes}


def _describe(option: Any) -> str:
    """An option that JSON has no type for. A table is known by a checksum of its rows."""
    if isinstance(option, DataFrame):
        return str(
            option.agg(F.sum(xxhash64(*option.columns).cast("decimal(20)"))).first()[0]
        )
    return str(option)


def _claim_ownership(store: TableStore, run: Mapping[str, Any]) -> None:
    """Record the run as the folder's owner. One that completed no step has no claim to it."""
    folder = f"{store.root}/_runs"
    claims = files.list_names(store.spark, folder)
    if claims and store.has_steps():
        owner = json.loads(files.read_text(store.spark, f"{folder}/{claims[-1]}"))
        if differing := [name for name in run if run[name] != owner.get(name)]:
            raise ValueError(
                f"{store.root} holds a run that differs in {', '.join(differing)};"
                " choose a new out_dir"
            )
    else:
        files.write_text(
            store.spark, f"{folder}/{len(claims) + 1:08d}.json", json.dumps(run)
        )
