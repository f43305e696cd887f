"""Tuned runs kept on disk, so that later steps and later sessions reuse them.

Tuning is the expensive step. Every run of a preset over a table folder is an
edition of its own: it becomes the current run once all of its outputs are
there, a stopped run leaves the earlier one whole, and the next run replaces
what it left behind. A run counts only for the table files it was tuned on:
changed tables lead to a new run.

Runs live in the folder named by the setting ``spark.claimwise.runs.dir``, or
else in ``claimwise/runs`` below ``spark.checkpoint.dir``, where later sessions
find them too. Old runs stay until their owner removes them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators import models as mdl
from claimwise.plans import jobs
from claimwise.plans.editions import Editions
from claimwise.plans.jobs import RunPaths, RunResult
from claimwise.session import digest, kept_workspace
from claimwise.sources.tables import LABELED, SCORING, read_table, table_path, validate_schema

RUNS_SETTING = "spark.claimwise.runs.dir"
_MADE_HERE: dict[str, RunResult] = {}


def _editions(spark: SparkSession, tables_dir: str, preset: mdl.Preset) -> Editions:
    root = spark.conf.get(RUNS_SETTING, None) or kept_workspace(spark, "runs")
    return Editions(spark, f"{root.rstrip('/')}/{preset.name}-{digest(tables_dir.rstrip('/'), repr(preset))}")


def tables_version(spark: SparkSession, tables_dir: str) -> str:
    """Changes with the names, sizes or times of the table files; their content is not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(tables_dir, LABELED), table_path(tables_dir, SCORING)]))
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{found[0]}-{found[1]}-{spark.conf.get(jobs.ROWS_SETTING, None)}"


def current_run(spark: SparkSession, tables_dir: str, preset: mdl.Preset) -> RunPaths | None:
    """The newest finished run of the preset on the tables as they are now."""
    found = _editions(spark, tables_dir, preset).current(tables_version(spark, tables_dir))
    return None if found is None else RunPaths(found)


def run_presets(spark: SparkSession, tables_dir: str, presets: list[mdl.Preset]) -> list[RunResult]:
    """Run the workflow of each preset on the claims tables, sharing one encoded input and one pool of fits."""
    labeled, scoring = read_table(spark, tables_dir, LABELED), read_table(spark, tables_dir, SCORING)
    validate_schema(labeled, scoring)
    version = tables_version(spark, tables_dir)
    given = jobs.model_input(labeled, scoring, presets)

    def run(preset: mdl.Preset) -> RunResult:
        editions = _editions(spark, tables_dir, preset)
        path = editions.begin(version)
        try:
            result = jobs.run_on(spark, given, preset, path, fits)
            editions.finish(path, version)
        finally:
            editions.leave(path)
        _MADE_HERE[path] = result
        return result

    try:
        with ThreadPoolExecutor(given.concurrent_fits()) as fits, ThreadPoolExecutor(len(presets)) as workflows:
            return list(workflows.map(run, presets))
    finally:
        given.release()


def tuned_runs(spark: SparkSession, tables_dir: str, presets: list[mdl.Preset]) -> list[RunPaths]:
    """Paths of a finished run of each preset; those that have none are run first, together."""
    found = {p.name: current_run(spark, tables_dir, p) for p in presets}
    absent = [p for p in presets if found[p.name] is None]
    if absent:
        found |= {r.preset.name: r.paths for r in run_presets(spark, tables_dir, absent)}
    return [found[p.name] for p in presets]


def tuned_run(spark: SparkSession, tables_dir: str, preset: str | mdl.Preset) -> RunPaths:
    """Paths of a finished run of the preset, running it first when there is none."""
    return tuned_runs(spark, tables_dir, [mdl.preset(preset) if isinstance(preset, str) else preset])[0]


def result_made_here(paths: RunPaths) -> RunResult | None:
    """The in-memory result of a run made by this process, if any."""
    return _MADE_HERE.get(paths.root)


def read_output(spark: SparkSession, paths: RunPaths, name: str) -> DataFrame:
    return spark.read.parquet(getattr(paths, name))
