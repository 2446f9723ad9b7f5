"""Full refresh: raw CSV exports through bronze, silver and gold, with quality gates.

The order is fixed: ingest every export into bronze, then build each model,
store it (replacing the old table) and run the checks that become runnable
once it exists. A model whose checks fail is left as written, models that
depend on it are not rebuilt, and after the remaining models are built the
refresh raises ``QualityGateError`` naming every failed check. On success it
returns the row count of every stored table.

Every table is written with Spark's overwrite, so a rerun after an
interrupted refresh replaces partial or stale tables instead of adding to
them, and each model reads its inputs back from storage, so no model's plan
re-runs the ones before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans import gold, silver
from clinicflow.plans.checks import DECLARED_CHECKS, Check, QualityGateError, enforce
from clinicflow.sources.ingest import ingest_directory
from clinicflow.sources.layers import LAYERS, Warehouse, layer_row_counts
from clinicflow.sources.published import PublishedTables
from clinicflow.sources.raw import DEFAULT_LOAD_TIME

# (model, layer, upstream models), in build order.
MODELS = (
    ("stg_patients", "silver", ()),
    ("stg_appointments", "silver", ("stg_patients",)),
    ("stg_lab_results", "silver", ()),
    ("dim_patients", "gold", ("stg_patients", "stg_appointments")),
    ("agg_monthly_appointments", "gold", ("stg_appointments",)),
    ("agg_lab_results_by_test", "gold", ("stg_lab_results",)),
)


def model_builders(
    bronze: Callable[[str], DataFrame],
    built: dict[str, DataFrame],
    as_of: dt.date | str | None,
) -> dict[str, Callable[[], DataFrame]]:
    """How each model is computed from stored bronze tables and stored upstream models."""
    return {
        "stg_patients": lambda: silver.stg_patients(bronze("patients")),
        "stg_appointments": lambda: silver.stg_appointments(
            bronze("appointments"), built["stg_patients"], heavy=silver.heavy_patients(bronze("appointments"))
        ),
        "stg_lab_results": lambda: silver.stg_lab_results(
            bronze("lab_results"), bronze("lab_reference_ranges")
        ),
        "dim_patients": lambda: gold.dim_patients(
            built["stg_patients"], built["stg_appointments"], as_of
        ),
        "agg_monthly_appointments": lambda: gold.agg_monthly_appointments(
            built["stg_appointments"]
        ),
        "agg_lab_results_by_test": lambda: gold.agg_lab_results_by_test(
            built["stg_lab_results"]
        ),
    }


def build_models(
    warehouse: Warehouse,
    as_of: dt.date | str | None = gold.DEFAULT_AS_OF,
    bronze: Callable[[str], DataFrame] | None = None,
    run_checks: bool = True,
) -> tuple[dict[str, DataFrame], list[tuple[Check, int]]]:
    """Build silver and gold in order, storing each model and reading it back.

    ``bronze`` returns a raw table by name (default: the warehouse's bronze
    tables). With ``run_checks`` each model's declared checks run right after
    it, and a model whose checks fail blocks the models that depend on it.
    Returns the stored models and the failed checks with their counts.
    """
    built: dict[str, DataFrame] = {}
    blocked: set[str] = set()
    failures: list[tuple[Check, int]] = []
    done: set[Check] = set()
    bronze = bronze or (lambda n: warehouse.table("bronze", n))
    builders = model_builders(bronze, built, as_of)
    for name, layer, upstream in MODELS:
        if any(u in blocked or u not in built for u in upstream):
            blocked.add(name)
            continue
        built[name] = warehouse.save(builders[name](), layer, name)
        if not run_checks:
            continue
        ready = [
            c for c in DECLARED_CHECKS
            if c not in done and name in c.depends_on and all(d in built for d in c.depends_on)
        ]
        done.update(ready)
        failed = enforce(ready, built)
        if failed:
            failures.extend(failed)
            blocked.update(c.table or name for c, _ in failed)
    return built, failures


def full_refresh(
    spark: SparkSession,
    raw_dir: str,
    warehouse_root: str,
    as_of: dt.date | str | None = gold.DEFAULT_AS_OF,
    load_time: dt.datetime | str | None = DEFAULT_LOAD_TIME,
    delimiter: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Rebuild every layer from the CSV exports in ``raw_dir``; row counts per stored table.

    ``delimiter`` separates the exports' fields; ``multi_line`` allows line
    breaks inside quoted fields, and then each file is read by one task.
    Raises ``QualityGateError`` when a declared check fails.
    """
    warehouse = Warehouse(spark, warehouse_root)
    ingest_directory(spark, raw_dir, warehouse, load_time, delimiter, multi_line)
    _, failures = build_models(warehouse, as_of)
    if failures:
        raise QualityGateError(failures)
    return layer_row_counts(spark, warehouse=warehouse)


def publish_refresh(
    store: PublishedTables,
    raw_dir: str,
    as_of: dt.date | str | None = gold.DEFAULT_AS_OF,
    load_time: dt.datetime | str | None = DEFAULT_LOAD_TIME,
) -> list[tuple[Check, int]]:
    """Rebuild every layer from the CSV exports in ``raw_dir`` and publish all tables at once.

    Readers of ``store`` keep the earlier tables until all new ones are stored and all
    declared checks have passed. Returns the failed checks; if there are any, nothing is
    published.
    """
    warehouse = Warehouse(store.spark, store.new_folder(), catalog=False)
    ingest_directory(store.spark, raw_dir, warehouse, load_time)
    _, failures = build_models(warehouse, as_of)
    if not failures:
        store.publish_warehouse(warehouse, {layer: warehouse.stored_tables(layer) for layer in LAYERS})
    return failures
