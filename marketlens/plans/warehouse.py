"""Build every model in dependency order, checking each one as it is built.

Staging models are published as views; dimension, fact and mart models are
written as tables, replacing their contents, and later models read the
stored copies (so each model is computed once and a lost executor restarts
from stored files). A model's checks run right after the models they read.
A model is skipped when a model it reads was skipped or failed a check.

Models are built level by level: a model's level is one past the level by
which every model it reads is built and checked. The checks that become
runnable at a level, and the row counts of the models built at it, are
taken in one job, so a staging view is scanned once for its count and its
checks together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.models import MODEL_INPUTS, STAGING_MODELS, Models
from marketlens.plans.quality import ROW_COUNT, SUITE, Check, run_checks
from marketlens.sources.storage import TableStore, publish_view

ANALYTICS = "analytics"
REPORT_SCHEMA = "node_name string, node_type string, status string, rows bigint"


class BuildFailed(RuntimeError):
    """Raised by callers that treat a failed check or skipped model as an error."""


@dataclass
class BuildResult:
    report: list[tuple[str, str, str, int | None]]
    models: Models

    @property
    def passed(self) -> bool:
        return all(status in ("built", "pass") for _, _, status, _ in self.report)

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.report, REPORT_SCHEMA)


def _levels(checks: Sequence[Check]) -> tuple[dict[str, int], dict[Check, int | None]]:
    """The build level of each model and the level at which each check runs.

    A check runs once its model and its parent are built; a check whose
    parent comes later in the build order never runs (None).
    """
    order = {name: i for i, name in enumerate(MODEL_INPUTS)}
    level: dict[str, int] = {}
    check_level: dict[Check, int | None] = {}
    done: dict[str, int] = {}
    for name, inputs in MODEL_INPUTS.items():
        level[name] = 1 + max((done[i] for i in inputs), default=-1)
        done[name] = level[name]
        for c in checks:
            if c.table != name:
                continue
            if any(r not in order or order[r] > order[name] for r in c.reads):
                check_level[c] = None
                continue
            check_level[c] = max(level[r] for r in c.reads)
            done[name] = max(done[name], check_level[c])
    return level, check_level


def build_warehouse(spark: SparkSession, raw: Mapping[str, DataFrame], store: TableStore,
                    namespace: str = ANALYTICS, checks: Sequence[Check] = SUITE) -> BuildResult:
    """Build the 16 models over ``raw`` and run ``checks``; returns the node report."""
    models = Models(spark, raw)
    level, check_level = _levels(checks)
    built: dict[str, bool] = {}
    failed: set[str] = set()
    rows: dict[str, int] = {}
    results: dict[Check, int] = {}
    for current in range(max(level.values()) + 1):
        new: list[str] = []
        for name, inputs in MODEL_INPUTS.items():
            if level[name] != current:
                continue
            if any(not built.get(i) or i in failed for i in inputs):
                built[name] = False
                continue
            df = models.get(name)
            stored = publish_view(df, name) if name in STAGING_MODELS else store.write(
                df, namespace, name)
            models.use(name, stored)
            built[name] = True
            new.append(name)
        due = [c for c in checks if check_level.get(c) == current
               and all(built.get(r) for r in c.reads)]
        if not new and not due:
            continue
        found = {(r.table_name, r.check_name, r.column_name): r.failures
                 for r in run_checks(due, models.get, count_rows=new).collect()}
        for name in new:
            rows[name] = found[(name, ROW_COUNT, ROW_COUNT)]
        for c in due:
            results[c] = found[(c.table, c.kind, c.column)]
            if results[c]:
                failed.add(c.table)
    report: list[tuple[str, str, str, int | None]] = []
    for name in MODEL_INPUTS:
        if built.get(name):
            report.append((name, "model", "built", rows[name]))
        else:
            report.append((name, "model", "skipped", None))
        for c in checks:
            if c.table != name:
                continue
            if c not in results:
                report.append((c.node_name, "check", "skipped", None))
            else:
                n = results[c]
                report.append((c.node_name, "check", "fail" if n else "pass", n))
    return BuildResult(report, models)
