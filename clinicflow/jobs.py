"""Named jobs over a folder of raw clinic exports.

Each job takes a Spark session and the folder holding the four raw exports
(``patients``, ``appointments``, ``lab_results``, ``lab_reference_ranges``)
and returns a DataFrame. Silver and gold inputs are built lazily from the
raw exports inside the same plan, so every job reads whole tables and its
work grows with them. The six model jobs also store their table in the
warehouse (replacing it) and return the stored rows.

Parameters shared by the jobs:

* ``as_of``: the date ages are counted to (default 2026-01-01, the first
  day after the exports' coverage, so reruns give the same ages);
* ``load_time``: the ``_ingested_at`` stamp of the raw rows;
* ``warehouse``: root folder of the layer tables, by default a folder under
  the session's ``spark.checkpoint.dir`` keyed by the source folder.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans import (
    checks, episodes, gold, identity, profiles, quarantine, refresh, reports, research, reviews, scheduling, silver,
)
from clinicflow.session import default_warehouse, ensure_checkpoint_dir, settings
from clinicflow.sources.csv import read_csv_text, write_csv
from clinicflow.sources.files import delete_folder
from clinicflow.sources.layers import Warehouse
from clinicflow.sources.raw import DEFAULT_LOAD_TIME, read_export


#: Clinic tables take about 10 bytes a row, so a task of Spark's usual size would hold the
#: IDs of many million rows in memory. Smaller tasks bound that, however large the tables are.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


class ClinicExports:
    """Raw exports of one folder and the silver and gold tables derived from them (lazy)."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        fmt: str = "parquet",
        as_of: dt.date | str | None = gold.DEFAULT_AS_OF,
        load_time: dt.datetime | str | None = DEFAULT_LOAD_TIME,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.as_of = as_of
        self.load_time = load_time

    def raw(self, name: str) -> DataFrame:
        return read_export(self.spark, self.source_dir, name, self.fmt)

    @cached_property
    def stg_patients(self) -> DataFrame:
        return silver.stg_patients(self.raw("patients"), self.load_time)

    @cached_property
    def patient_keys(self) -> DataFrame:
        return silver.patient_keys(self.raw("patients"))

    @cached_property
    def stg_appointments(self) -> DataFrame:
        return silver.stg_appointments(self.raw("appointments"), self.patient_keys, self.load_time)

    @cached_property
    def stg_lab_results(self) -> DataFrame:
        return silver.stg_lab_results(self.raw("lab_results"), self.raw("lab_reference_ranges"))

    @cached_property
    def dim_patients(self) -> DataFrame:
        appointments = silver.unique_appointments(self.raw("appointments"), self.load_time)
        return gold.dim_patients(self.stg_patients, appointments, self.as_of)

    @cached_property
    def agg_monthly_appointments(self) -> DataFrame:
        return gold.agg_monthly_appointments(self.stg_appointments)

    @cached_property
    def agg_lab_results_by_test(self) -> DataFrame:
        return gold.agg_lab_results_by_test(self.stg_lab_results)

    def checked(self, check: Callable[[dict[str, DataFrame]], DataFrame]) -> DataFrame:
        """The checkpointed result of ``check`` over the six models, each built and stored once.

        Each call writes the models to a new folder, registers nothing and
        deletes the folder in the end, so concurrent runs neither collide nor
        replace the tables the model jobs store.
        """
        ensure_checkpoint_dir(self.spark)
        folder = f"{default_warehouse(self.spark, self.source_dir)}/check-runs/{uuid.uuid4().hex}"
        try:
            wh = Warehouse(self.spark, folder, catalog=False)
            with settings(self.spark, SMALL_TASKS):
                built, _ = refresh.build_models(wh, self.as_of, bronze=self.raw, run_checks=False)
                return check(built).checkpoint()
        finally:
            delete_folder(self.spark, folder)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "stg_patients": self.stg_patients,
            "stg_appointments": self.stg_appointments,
            "stg_lab_results": self.stg_lab_results,
            "dim_patients": self.dim_patients,
            "agg_monthly_appointments": self.agg_monthly_appointments,
            "agg_lab_results_by_test": self.agg_lab_results_by_test,
        }


def _store(
    spark: SparkSession, source_dir: str, warehouse: str | None, layer: str, name: str, df: DataFrame
) -> DataFrame:
    wh = Warehouse(spark, warehouse or default_warehouse(spark, source_dir))
    return wh.save(df, layer, name)


# Silver and gold models, stored in the warehouse.


def stg_patients(
    spark: SparkSession,
    source_dir: str,
    warehouse=None,
    load_time=DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Silver patients: trimmed, standardised, typed, one row per patient ID; stored."""
    ex = ClinicExports(spark, source_dir, load_time=load_time)
    return _store(spark, source_dir, warehouse, "silver", "stg_patients", ex.stg_patients)


def stg_appointments(
    spark: SparkSession,
    source_dir: str,
    warehouse=None,
    load_time=DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Silver appointments: cleaned, one row per appointment ID, known patients only; stored."""
    ex = ClinicExports(spark, source_dir, load_time=load_time)
    return _store(spark, source_dir, warehouse, "silver", "stg_appointments", ex.stg_appointments)


def stg_lab_results(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Silver lab results: numeric values with normal range and flag; stored."""
    ex = ClinicExports(spark, source_dir)
    return _store(spark, source_dir, warehouse, "silver", "stg_lab_results", ex.stg_lab_results)


def dim_patients(
    spark: SparkSession,
    source_dir: str,
    warehouse=None,
    as_of=gold.DEFAULT_AS_OF,
) -> DataFrame:
    """Gold patient dimension with age band and appointment activity; stored."""
    ex = ClinicExports(spark, source_dir, as_of=as_of)
    return _store(spark, source_dir, warehouse, "gold", "dim_patients", ex.dim_patients)


def agg_monthly_appointments(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Gold monthly appointment figures; stored, returned in month order."""
    ex = ClinicExports(spark, source_dir)
    stored = _store(
        spark, source_dir, warehouse, "gold", "agg_monthly_appointments", ex.agg_monthly_appointments
    )
    return stored.orderBy(reports.month_order())


def agg_lab_results_by_test(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Gold monthly lab figures per test and unit; stored, returned by test and month."""
    ex = ClinicExports(spark, source_dir)
    stored = _store(
        spark, source_dir, warehouse, "gold", "agg_lab_results_by_test", ex.agg_lab_results_by_test
    )
    return stored.orderBy(stored.test_name.asc_nulls_last(), reports.month_order())


# Reports.


def provider_no_show_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-show rate per provider, highest first."""
    return reports.provider_no_show_rate(ClinicExports(spark, source_dir).stg_appointments)


def revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month revenue change against the previous monthly row."""
    return reports.revenue_growth(ClinicExports(spark, source_dir).agg_monthly_appointments)


def top_patients_by_state(
    spark: SparkSession,
    source_dir: str,
    as_of=gold.DEFAULT_AS_OF,
) -> DataFrame:
    """Three highest-revenue patients per state, ties kept."""
    return reports.top_patients_by_state(ClinicExports(spark, source_dir, as_of=as_of).dim_patients)


def abnormal_by_test_and_age(
    spark: SparkSession,
    source_dir: str,
    as_of=gold.DEFAULT_AS_OF,
) -> DataFrame:
    """Abnormal lab share per test and age band, known patients only."""
    ex = ClinicExports(spark, source_dir, as_of=as_of)
    return reports.abnormal_by_test_and_age(ex.stg_lab_results, ex.dim_patients)


def abnormal_by_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Abnormal lab share per test over all time, highest first."""
    return reports.abnormal_by_test(ClinicExports(spark, source_dir).stg_lab_results)


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows removed by cleaning for patients, appointments and lab results.

    Silver patients hold one row per distinct trimmed ID, so their count is
    taken from the ID column alone.
    """
    ex = ClinicExports(spark, source_dir)
    return reports.cleaning_audit(
        [
            ("patients", ex.raw("patients"), ex.patient_keys),
            ("appointments", ex.raw("appointments"), ex.stg_appointments),
            ("lab_results", ex.raw("lab_results"), ex.stg_lab_results),
        ]
    )


def monthly_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five months of the monthly appointment table."""
    return reports.monthly_head(ClinicExports(spark, source_dir).agg_monthly_appointments)


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments and revenue per month."""
    return reports.monthly_trend(ClinicExports(spark, source_dir).agg_monthly_appointments)


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total completed revenue in whole dollars."""
    return reports.total_revenue(ClinicExports(spark, source_dir).agg_monthly_appointments)


def best_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month with the highest completed revenue, as 'Month YYYY'."""
    return reports.best_month(ClinicExports(spark, source_dir).agg_monthly_appointments)


def overall_no_show_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-show share over all appointments, from the monthly totals."""
    return reports.overall_no_show_rate(ClinicExports(spark, source_dir).agg_monthly_appointments)


def age_group_profile(spark: SparkSession, source_dir: str, as_of=gold.DEFAULT_AS_OF) -> DataFrame:
    """Patients, mean appointments and mean revenue per age band."""
    return reports.age_group_profile(ClinicExports(spark, source_dir, as_of=as_of).dim_patients)


def patient_age_bands(spark: SparkSession, source_dir: str, as_of=gold.DEFAULT_AS_OF) -> DataFrame:
    """Silver patients per age and age band."""
    return reports.patient_age_bands(ClinicExports(spark, source_dir, as_of=as_of).dim_patients)


def appointment_removals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw appointment rows removed as repeats and as orphans."""
    ex = ClinicExports(spark, source_dir)
    raw = ex.raw("appointments")
    ids = silver.clean_appointments(raw).select("appointment_id")
    return reports.appointment_removals(raw, ids, ex.stg_appointments)


def lab_results_unknown_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lab results whose patient is not a silver patient."""
    ex = ClinicExports(spark, source_dir)
    return reports.lab_results_unknown_patient(ex.stg_lab_results, ex.patient_keys)


def approx_active_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients per month."""
    return reports.approx_active_patients(ClinicExports(spark, source_dir).stg_appointments)


# Value profiles of the cleaning rules.


def capitalize_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned spelling of every raw first and last name."""
    return profiles.capitalize_name_profile(ClinicExports(spark, source_dir).raw("patients"))


def standardize_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw gender spelling mapped to male, female or unknown."""
    return profiles.standardize_gender_profile(ClinicExports(spark, source_dir).raw("patients"))


def parse_mixed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw birth-date text read as a date."""
    return profiles.parse_mixed_dates_profile(ClinicExports(spark, source_dir).raw("patients"))


def normalize_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw state code trimmed and upper-cased."""
    return profiles.normalize_state_profile(ClinicExports(spark, source_dir).raw("patients"))


def normalize_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw email trimmed and lower-cased, blanks to NULL."""
    return profiles.normalize_email_profile(ClinicExports(spark, source_dir).raw("patients"))


def standardize_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw status spelling mapped to completed, cancelled or no_show."""
    return profiles.standardize_status_profile(ClinicExports(spark, source_dir).raw("appointments"))


def positive_or_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw visit duration as a positive whole number, else NULL."""
    return profiles.positive_or_null_profile(ClinicExports(spark, source_dir).raw("appointments"))


def parse_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw price text as decimal(10,2), NULL when not a plain number."""
    return profiles.parse_price_profile(ClinicExports(spark, source_dir).raw("appointments"))


def parse_schedule_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw appointment row with its parsed time."""
    return profiles.parse_schedule_time_rows(ClinicExports(spark, source_dir).raw("appointments"))


def parse_lab_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw lab value text read as a number."""
    return profiles.parse_lab_value_profile(ClinicExports(spark, source_dir).raw("lab_results"))


def lab_range_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normal range picked up by each trimmed lab test name."""
    ex = ClinicExports(spark, source_dir)
    return profiles.lab_range_lookup(ex.raw("lab_results"), ex.raw("lab_reference_ranges"))


# Data-quality checks.


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicated values in the five columns declared unique."""
    return ClinicExports(spark, source_dir).checked(checks.unique_violations)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with NULL in the nine columns declared not null."""
    return ClinicExports(spark, source_dir).checked(checks.not_null_violations)


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the declared lists."""
    return ClinicExports(spark, source_dir).checked(checks.accepted_values_violations)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver appointments whose patient is not a silver patient."""
    return checks.relationship_violations(ClinicExports(spark, source_dir).tables())


def check_non_negative_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months with negative completed revenue."""
    return checks.negative_revenue_months(ClinicExports(spark, source_dir).tables())


def check_rate_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rates outside 0 to 100."""
    return checks.rate_violations(ClinicExports(spark, source_dir).tables())


def quality_report(spark: SparkSession, source_dir: str, fail_on_error=True) -> DataFrame:
    """The 21 declared checks with their failure counts.

    With ``fail_on_error`` (the default) a failed check raises
    ``QualityGateError``, failing the build.
    """
    report = ClinicExports(spark, source_dir).checked(checks.quality_report)
    if fail_on_error:
        failed = [(c, r.failures) for c, r in zip(checks.DECLARED_CHECKS, report.collect()) if r.failures]
        if failed:
            raise checks.QualityGateError(failed)
    return report


# Export.


def csv_export(spark: SparkSession, source_dir: str, out_dir=None, table="patients") -> DataFrame:
    """Write a raw export as headed CSV part files and return the rows read back as text.

    Padding, case, Unicode, quotes and commas survive the round trip; NULL
    reads back as NULL. ``out_dir`` defaults to a folder next to the warehouse.
    """
    out = out_dir or f"{default_warehouse(spark, source_dir)}/exports/{table}.csv"
    write_csv(ClinicExports(spark, source_dir).raw(table), out)
    return read_csv_text(spark, out, multi_line=True)


# Further reports.


def appointment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, no-show rate and revenue per appointment type and month."""
    return reports.appointment_type_mix(ClinicExports(spark, source_dir).stg_appointments)


def provider_monthly_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed visits and their minutes per provider and month."""
    return reports.provider_monthly_minutes(ClinicExports(spark, source_dir).stg_appointments)


def patient_lab_summary(
    spark: SparkSession,
    source_dir: str,
    as_of=gold.DEFAULT_AS_OF,
) -> DataFrame:
    """Lab results and abnormal share per known patient, with age band."""
    ex = ClinicExports(spark, source_dir, as_of=as_of)
    return reports.patient_lab_summary(ex.stg_lab_results, ex.dim_patients)


def no_show_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-show rate per weekday and hour of the visit."""
    return reports.no_show_by_weekday_hour(ClinicExports(spark, source_dir).stg_appointments)


def patient_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signup-month cohorts and the months in which their patients booked."""
    ex = ClinicExports(spark, source_dir)
    return reports.patient_retention_cohorts(ex.stg_patients, ex.stg_appointments)


# Reviews.


def abnormal_result_follow_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every abnormal lab result with the patient's next completed visit, if any."""
    ex = ClinicExports(spark, source_dir)
    return reviews.abnormal_result_follow_up(ex.stg_lab_results, ex.stg_appointments)


def lab_reference_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usual range of each lab test, estimated from its results, beside the stored range."""
    return reviews.lab_reference_intervals(ClinicExports(spark, source_dir).stg_lab_results)


def provider_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked and completed minutes per provider and week against weekly capacity."""
    ex = ClinicExports(spark, source_dir)
    return reviews.provider_utilisation(ex.stg_appointments, ex.raw("providers"))


def patient_master_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver patient with the smallest patient ID of the same person and the number of their IDs."""
    return identity.patient_master_index(ClinicExports(spark, source_dir).stg_patients)


def cleaning_quarantine(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Every raw row that cleaning drops, with the reason; stored with all its columns as exported."""
    store = Warehouse(spark, warehouse or default_warehouse(spark, source_dir), catalog=False)
    ex = ClinicExports(spark, source_dir)
    return quarantine.quarantine(store, *[ex.raw(name) for name in ("patients", "appointments", "lab_results")])


def double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits for which the clinician is already booked, with the number of visits they collide with."""
    return scheduling.double_bookings(ClinicExports(spark, source_dir).stg_appointments)


def no_show_risk(spark: SparkSession, source_dir: str, split=scheduling.DEFAULT_SPLIT) -> DataFrame:
    """Estimated probability that each booking from ``split`` on will be missed."""
    return scheduling.no_show_risk(ClinicExports(spark, source_dir).stg_appointments, split)


def care_episodes(spark: SparkSession, source_dir: str, gap_days=30) -> DataFrame:
    """Each patient's completed visits and lab results in episodes, with their length and revenue."""
    ex = ClinicExports(spark, source_dir)
    return episodes.care_episodes(ex.stg_appointments, ex.stg_lab_results, ex.patient_keys, gap_days)


def research_extract(
    spark: SparkSession, source_dir: str, secret=None, as_of=gold.DEFAULT_AS_OF, k=11, warehouse=None
) -> DataFrame:
    """Lab results without identities, stored as ``extracts/lab_results``.

    Without a ``secret`` a random one is used and forgotten, so nobody can trace
    the codes and the next extract has others.
    """
    ex = ClinicExports(spark, source_dir)
    heavy = silver.heavy_patients(ex.raw("lab_results"))
    extract = research.research_extract(ex.stg_lab_results, ex.stg_patients, secret or secrets.token_hex(32), as_of, k, heavy)
    store = Warehouse(spark, warehouse or default_warehouse(spark, source_dir), catalog=False)
    return store.save(extract, "extracts", "lab_results")
