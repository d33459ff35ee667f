"""Help-desk incident reports. Unless noted, reports use the latest version of each incident."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.functions.numbers import is_positive
from pollhouse.functions.text import NULL_TOKENS
from pollhouse.functions.ticket_codes import criticality_code, fault_type_code
from pollhouse.functions.times import (
    DAY,
    EPOCH,
    elapsed_hours,
    epoch_to_text,
    from_epoch,
    epoch_to_month_start,
    valid_epoch_or_null,
    run_date_text,
    shift_fixed_offset,
    to_named_zone,
)
from pollhouse.operators.filters import filled
from pollhouse.operators.latest import top_n_per_group
from pollhouse.operators.nulls import fill_nulls_with_sentinel, normalize_nulls
from pollhouse.operators.quantiles import weighted_quantile
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import read_input
from pollhouse.views import current_incidents

BACKLOG_START = date(2022, 1, 1)


def normalise_missing_values(help_desk: DataFrame) -> DataFrame:
    """Replace null tokens with nulls in every help-desk row and count the values replaced."""
    columns = ["submitter", "assignee", "resolution", "tiempo_afectacion_minutos"]
    null_count = sum(F.isnull(name).cast("int") for name in columns)
    selected = help_desk.select(
        "incident_number",
        "last_modified_date",
        *columns,
        (-null_count).alias("values_nulled"),
    )
    normalised = normalize_nulls(selected, NULL_TOKENS, columns).withColumns(
        {
            "values_nulled": F.col("values_nulled") + null_count,
            "assignee_label": F.col("assignee"),
        }
    )
    return fill_nulls_with_sentinel(normalised, ["assignee_label"])


def ticket_null_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert exported ``nan``, ``<NA>`` and ``None`` to null so they are not treated as names."""
    return normalise_missing_values(read_input(spark, data_dir, "help_desk"))


def convert_submit_times(help_desk: DataFrame) -> DataFrame:
    """Return each incident's submit time in UTC, the fixed local offset and the named time zone."""
    incidents = current_incidents(
        help_desk, valid_epoch_or_null("submit_date").alias("submitted")
    )
    submit_ts = from_epoch("submitted")
    return incidents.select(
        "incident_number",
        epoch_to_text("submitted").alias("utc_text"),
        shift_fixed_offset(submit_ts).alias("fixed_time"),
        to_named_zone(submit_ts).alias("zone_time"),
    ).withColumns(
        {
            "clocks_differ": F.col("fixed_time") != F.col("zone_time"),
            "local_date": run_date_text("zone_time"),
            "previous_date": run_date_text("zone_time", days_back=1),
        }
    )


def ticket_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tickets that daylight saving shifts an hour from the traffic history's fixed offset."""
    return convert_submit_times(read_input(spark, data_dir, "help_desk"))


def newest_per_organization(help_desk: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most recently submitted incidents for each organization."""
    detail_cols = ["submit_date", "status", "priority"]
    incidents = filled(
        current_incidents(help_desk, "organization", *detail_cols), "submit_date"
    )
    newest_first = [F.desc("submit_date"), F.desc("incident_number")]
    ranked = top_n_per_group(incidents, ["organization"], newest_first, top_n)
    return ranked.select("organization", "position", "incident_number", *detail_cols)


def newest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five newest incidents per organization as a quick data freshness check."""
    return newest_per_organization(read_input(spark, data_dir, "help_desk"))


def summarise_by_month(help_desk: DataFrame) -> DataFrame:
    """Aggregate counts, durations and impact by organization, month, fault type and criticality."""
    keys = ["organization", "month_start", "tipofalla_id", "criticidadticket_id"]
    impact_minutes = F.col("tiempo_afectacion_minutos")
    incidents = current_incidents(
        help_desk,
        "organization",
        epoch_to_month_start("submit_date").alias("month_start"),
        fault_type_code("resolution_category_tier_2").alias("tipofalla_id"),
        criticality_code("impact").alias("criticidadticket_id"),
        elapsed_hours("submit_date", "closed_date").alias("hours"),
        F.when(is_positive(impact_minutes), impact_minutes).alias("minutes"),
    ).where(F.isnotnull("month_start"))
    # Pack the keys into a struct so the join is null-safe when the organization is null.
    keyed = incidents.withColumn("group", F.struct(*keys))
    totals = keyed.groupBy("group").agg(
        F.count("*").alias("incidents"),
        F.count("hours").alias("closed"),
        F.avg("hours").alias("mean_hours"),
        F.count("minutes").alias("affected"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("affected_minutes"),
    )
    median_bounds = weighted_quantile(keyed, ["group"], "hours", F.lit(1), 0.5)
    median = ((F.col("lower") + F.col("upper")) / 2).alias("median_hours")
    return totals.join(median_bounds, "group").select(
        "group.*",
        "incidents",
        "closed",
        "mean_hours",
        median,
        "affected",
        "affected_minutes",
    )


def ticket_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly service report of incident counts, resolution times and impact."""
    return summarise_by_month(read_input(spark, data_dir, "help_desk"))


def daily_backlog(help_desk: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count opened, closed and still-open incidents per organization and UTC day.

    Days with no activity are included.
    """
    first_day, last_day = ((day - EPOCH.date()).days for day in (start_date, end_date))
    incidents = current_incidents(
        help_desk, "organization", "submit_date", "closed_date"
    )
    closed_at = F.when(
        F.isnotnull("closed_date"), F.greatest("submit_date", "closed_date")
    )

    def build_event(epoch_seconds: Column, is_opening: bool) -> Column:
        # Clamp events outside the date range to the day just before or just after it.
        day = F.least(F.floor(epoch_seconds / DAY.total_seconds()), F.lit(last_day + 1))
        day = F.greatest(day, F.lit(first_day - 1)).cast("int")
        return F.struct(day.alias("day"), F.lit(is_opening).alias("opens"))

    events = F.array(
        build_event(F.col("submit_date"), True), build_event(closed_at, False)
    )
    daily_counts = (
        filled(incidents, "organization", "submit_date")
        .select("organization", F.inline(events))
        .groupBy("organization", "day")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    # After aggregation, each organization has at most one row per day of the date range.
    org_window = Window.partitionBy("organization").orderBy("day")
    days_to_fill = F.sequence(
        F.when(F.row_number().over(org_window) == 1, first_day - 1).otherwise(
            F.col("day")
        ),
        F.lead("day", default=last_day + 2).over(org_window) - 1,
    )
    day, report_day = F.col("day"), F.col("shown")
    return (
        daily_counts.withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(org_window)
        )
        .withColumn("stretch", days_to_fill)
        .withColumn("shown", F.explode("stretch"))
        .where(report_day.between(first_day, last_day))
        .select(
            "organization",
            F.date_from_unix_date(report_day).alias("report_date"),
            F.when(report_day == day, F.col("opened")).otherwise(0).alias("opened"),
            F.when(report_day == day, F.col("closed")).otherwise(0).alias("closed"),
            F.when(report_day >= day, F.col("backlog")).otherwise(0).alias("backlog"),
        )
    )


def ticket_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each organization's daily backlog of open incidents through the run date."""
    help_desk = read_input(spark, data_dir, "help_desk")
    return daily_backlog(help_desk, BACKLOG_START, settings.run_time.date())
