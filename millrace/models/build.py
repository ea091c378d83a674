"""Materialize and test models layer by layer."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.quality.data_tests import DataTest, DataTestReport, run_tests
from millrace.sources.catalog import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A named dataset built by applying ``select`` to the sources or models in ``inputs``, materialized as ``kind``."""

    name: str
    select: Callable[..., DataFrame]
    inputs: Sequence[str]
    kind: str
    tests: Sequence[DataTest] = ()


@dataclass(frozen=True)
class BuildResult:
    """The materialized models by name, their data test report, and the names of skipped models."""

    models: Mapping[str, DataFrame]
    report: DataTestReport
    skipped: Sequence[str]


def build_models(
    layers: Sequence[Sequence[Model]],
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    gated: bool = False,
) -> BuildResult:
    """Materialize the models in order and run their data tests on the stored output.

    A model can read sources and previously materialized models. By default, test failures are only reported. If
    ``gated`` is set, each layer is tested as soon as it is built, and later layers skip models downstream of a failure.
    """
    tables = dict(sources)
    report, pending_tests, skipped = DataTestReport((), {}), {}, []
    for layer in layers:
        failed = {outcome.model for outcome in report.failed}
        runnable = []
        for model in layer:
            if failed.union(skipped).isdisjoint(model.inputs):
                runnable.append(model)
            else:
                skipped.append(model.name)
        for model in runnable:
            df = model.select(*(tables[name] for name in model.inputs))
            tables[model.name] = warehouse.store(df, model.name, model.kind)
            pending_tests[model.name] = [
                test for test in model.tests if set(test.refers_to).isdisjoint(skipped)
            ]
        if gated:
            report, pending_tests = report + run_tests(tables, pending_tests), {}
    if skipped:
        log.warning("skipped because an input failed its tests: %s", ", ".join(skipped))
    models = {name: df for name, df in tables.items() if name not in sources}
    return BuildResult(models, report + run_tests(tables, pending_tests), skipped)
