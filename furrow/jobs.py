"""Job entry points: each takes a session and a source, scans the tables and returns a report.

``source`` is a folder of Parquet extracts (a path or ``ParquetSource``), a ``JdbcSource`` or
already scanned ``FarmTables``. ``as_of`` is the report date and defaults to today.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.plans import calendar as calendar_plans
from furrow.plans import cycles as cycle_plans
from furrow.plans import harvest as harvest_plans
from furrow.plans import land_prep as land_prep_plans
from furrow.plans import legend as legend_plans
from furrow.plans import line_store as line_store_plans
from furrow.plans import lines as line_plans
from furrow.plans import models as model_plans
from furrow.plans import history as history_plans
from furrow.plans import incremental as incremental_plans
from furrow.plans import publish as publish_plans
from furrow.plans import quality as quality_plans
from furrow.session import checkpoint_root
from furrow.sources.sinks import commit, new_run_id, publish, read_output, read_written, write_output
from furrow.sources.tables import FarmTables, scan_query, scan_tables


def land_prep_report(spark: SparkSession, source, as_of=None, days: int = 7) -> DataFrame:
    """Recent and upcoming plantings with their land readiness, ordered by planting date."""
    return land_prep_plans.land_prep_report(scan_tables(spark, source), as_of, days)


def land_prep_sheet(spark: SparkSession, source, as_of=None, days: int = 7, target: str | None = None, fmt: str = "csv") -> DataFrame:
    """Land-preparation rows with the status cell's colours.

    With ``target`` the report is written there under its export headings.
    """
    tables = scan_tables(spark, source)
    if target:
        report = land_prep_plans.land_prep_report(tables, as_of, days)
        publish(spark, target, {"land_prep_sheet": report.toDF(*land_prep_plans.REPORT_HEADERS)}, fmt)
    return land_prep_plans.land_prep_sheet(tables, as_of, days)


def report_column_widths(spark: SparkSession, source, as_of=None, days: int = 7) -> DataFrame:
    """Export widths of the land-preparation report columns."""
    return land_prep_plans.report_column_widths(scan_tables(spark, source), as_of, days)


def readiness_summary_by_week(spark: SparkSession, source, as_of=None, days: int = 7) -> DataFrame:
    """Cleared and uncleared land-preparation rows per planting week."""
    return land_prep_plans.readiness_summary_by_week(scan_tables(spark, source), as_of, days)


def activity_calendar(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The dense partition-by-week activity calendar, in label, year, week order."""
    return calendar_plans.sort_calendar(calendar_plans.activity_calendar(scan_tables(spark, source), as_of))


def calendar_changes(spark: SparkSession, source, as_of=None, since=None) -> DataFrame:
    """Calendar cells that changed since the last export, a week before ``as_of`` unless ``since`` says otherwise."""
    return calendar_plans.calendar_changes(scan_tables(spark, source), as_of, since)


def weekly_totals(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Harvest displayed per calendar week column."""
    return calendar_plans.weekly_totals(scan_tables(spark, source), as_of)


def weekly_activity(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Calendar activity summed per label, area, crop, colour, action, year, week and month."""
    return calendar_plans.weekly_activity(scan_tables(spark, source), as_of)


def block_area(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The area shown beside each calendar label."""
    return calendar_plans.block_area(scan_tables(spark, source), as_of)


def activity_years(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Years with calendar activity and their week-column counts."""
    return calendar_plans.activity_years(scan_tables(spark, source), as_of)


def cell_winner(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The activity group each calendar cell shows."""
    return calendar_plans.cell_winner(scan_tables(spark, source), as_of)


def calendar_with_totals(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The long calendar followed by its weekly Total row."""
    return calendar_plans.sort_calendar_with_totals(calendar_plans.calendar_with_totals(scan_tables(spark, source), as_of))


def calendar_week_columns(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The calendar sheet's week columns with positions and headers."""
    return calendar_plans.calendar_week_columns(scan_tables(spark, source), as_of)


def calendar_header_spans(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Column spans of the calendar's year and month headers."""
    return calendar_plans.calendar_header_spans(scan_tables(spark, source), as_of)


def calendar_wide_map(spark: SparkSession, source, as_of=None, target: str | None = None, fmt: str = "csv") -> DataFrame:
    """One row per calendar label plus Total, with the shown cells in a map.

    With ``target`` the wide sheet is written there (see ``calendar_sheet_wide``).
    """
    if target:
        calendar_sheet_wide(spark, source, as_of, target, fmt)
    return calendar_plans.calendar_wide_map(scan_tables(spark, source), as_of)


def calendar_sheet_wide(spark: SparkSession, source, as_of=None, target: str | None = None, fmt: str = "csv") -> DataFrame:
    """The wide calendar sheet: one column per week.

    With ``target`` it is written there in sheet order, under BLOCKS, AREA and the weeks.
    """
    wide = calendar_plans.calendar_sheet_wide(scan_tables(spark, source), as_of)
    if target:
        publish(spark, target, {"calendar_sheet": calendar_plans.calendar_sheet_export(wide)}, fmt)
    return wide


def calendar_column_widths(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Display width of every column of the wide calendar sheet."""
    return calendar_plans.calendar_column_widths(scan_tables(spark, source), as_of)


def calendar_reconciliation(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Harvest recorded versus displayed in the calendar, per year."""
    return calendar_plans.calendar_reconciliation(scan_tables(spark, source), as_of)


def crop_legend(spark: SparkSession, source) -> DataFrame:
    """Crop names used by live lines with one display colour each."""
    return legend_plans.crop_legend(scan_tables(spark, source))


def crop_color_lookup(spark: SparkSession, source) -> DataFrame:
    """One display colour per crop name over the whole crop list."""
    return legend_plans.crop_color_lookup(scan_tables(spark, source))


def activity_lines(spark: SparkSession, source) -> DataFrame:
    """Every live line once, enriched with label, area, crop, colour and date parts."""
    return line_plans.activity_lines(scan_tables(spark, source))


def date_parts(spark: SparkSession, source) -> DataFrame:
    """Calendar and display forms of every activity date."""
    return line_plans.date_parts(scan_tables(spark, source))


def planting_readiness(spark: SparkSession, source) -> DataFrame:
    """Every live planting with each preparation batch's readiness, no date cutoff."""
    return line_plans.planting_readiness(scan_tables(spark, source))

def harvest_by_crop_week(spark: SparkSession, source) -> DataFrame:
    """True harvest per crop name and calendar week."""
    return harvest_plans.harvest_by_crop_week(scan_tables(spark, source))

def harvest_rollup_by_block(spark: SparkSession, source) -> DataFrame:
    """Yearly harvest per label, per block and for the farm."""
    return harvest_plans.harvest_rollup_by_block(scan_tables(spark, source))

def harvest_crop_month_pivot(spark: SparkSession, source) -> DataFrame:
    """Each crop's yearly harvest as twelve monthly columns and a total."""
    return harvest_plans.harvest_crop_month_pivot(scan_tables(spark, source))

def yield_per_area(spark: SparkSession, source) -> DataFrame:
    """Yearly harvest of each partition against its area."""
    return harvest_plans.yield_per_area(scan_tables(spark, source))

def cumulative_harvest_by_crop(spark: SparkSession, source) -> DataFrame:
    """Daily crop harvest with its year-to-date running total."""
    return harvest_plans.cumulative_harvest_by_crop(scan_tables(spark, source))

def top_partitions_by_harvest(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k labels with the largest harvest per year."""
    return harvest_plans.top_partitions_by_harvest(scan_tables(spark, source), k)

def harvest_week_over_week(spark: SparkSession, source) -> DataFrame:
    """Weekly crop harvest beside the previous week's."""
    return harvest_plans.harvest_week_over_week(scan_tables(spark, source))

def monthly_harvest(spark: SparkSession, source) -> DataFrame:
    """Harvest lines, total and mean yield per crop and month."""
    return harvest_plans.monthly_harvest(scan_tables(spark, source))

def yield_outliers(spark: SparkSession, source, factor: int = 100) -> DataFrame:
    """Harvest lines with non-positive or outsized yields."""
    return harvest_plans.yield_outliers(scan_tables(spark, source), factor)

def clean_weekly_harvest(spark: SparkSession, source, factor: int = 100, target: str | None = None) -> DataFrame:
    """Weekly harvest from cleaned lines beside the harvest as recorded.

    The clean lines, under their corrected action, and the rejected ones with their reasons are
    written to ``target``, or to a new folder under the session's checkpoint folder.
    """
    target = target or f"{checkpoint_root(spark)}/clean-harvest-{new_run_id()}"
    lines = harvest_plans.clean_harvest_lines(scan_tables(spark, source), factor)
    publish(spark, target, {"harvest_lines": lines})
    lines = read_output(spark, target, "harvest_lines")
    publish(spark, target, {
        "clean_harvest_lines": lines.where("reason IS NULL").drop("reason"),
        "rejected_harvest_lines": lines.where("reason IS NOT NULL"),
    })
    return harvest_plans.clean_weekly_harvest(lines)

def harvest_week_versions(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Every past state of the weekly harvest totals.

    The versions are written to ``target``, or to a new folder under the session's checkpoint folder.
    ``harvest_week_on`` reads the totals of any day from there.
    """
    target = target or f"{checkpoint_root(spark)}/harvest-versions-{new_run_id()}"
    publish(spark, target, {"harvest_week_versions": harvest_plans.harvest_week_versions(scan_tables(spark, source))})
    return read_output(spark, target, "harvest_week_versions")

def harvest_week_on(spark: SparkSession, target: str, day) -> DataFrame:
    """Weekly harvest totals as they stood at the end of ``day``, from the versions under ``target``."""
    return harvest_plans.harvest_known_on(read_output(spark, target, "harvest_week_versions"), day)

def harvest_level_shifts(spark: SparkSession, source) -> DataFrame:
    """Lasting changes in the level of each crop's weekly harvest."""
    return harvest_plans.harvest_level_shifts(scan_tables(spark, source))

def approx_cycles_per_week_span(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Approximate distinct cycles active in any span of weeks.

    One summary per week is written to ``target``, or to a new folder under the session's checkpoint folder,
    and every span is answered from these.
    """
    target = target or f"{checkpoint_root(spark)}/cycle-summaries-{new_run_id()}"
    publish(spark, target, {"weekly_cycles": cycle_plans.weekly_cycle_sketches(scan_tables(spark, source))})
    return cycle_plans.cycles_per_week_span(read_output(spark, target, "weekly_cycles"))

def frequent_crop_sequences(spark: SparkSession, source, min_share: float = 0.1, min_partitions: int = 5) -> DataFrame:
    """Orders of crops that many partitions follow over several cycles."""
    return cycle_plans.frequent_crop_sequences(scan_tables(spark, source), min_share, min_partitions)

def line_store_layout(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Store the activity lines for searches by date or by cycle and list the files with their spans.

    The files go to ``target``, or to a new folder under the session's checkpoint folder. ``stored_lines`` searches them.
    """
    target = target or f"{checkpoint_root(spark)}/line-store-{new_run_id()}"
    files = line_store_plans.store_lines(scan_tables(spark, source), target)
    return files.select("file_no", "lines", "min_date", "max_date", "min_event_id", "max_event_id")

def stored_lines(spark: SparkSession, target: str, day=None, event_id: int | None = None) -> DataFrame:
    """Lines of one day, one cycle or both, from the files under ``target`` that can hold them."""
    return line_store_plans.find_lines(spark, target, day, event_id)

def harvest_sessions(spark: SparkSession, source, gap_days: int = 3) -> DataFrame:
    """Runs of nearly consecutive picking days per cycle."""
    return harvest_plans.harvest_sessions(scan_tables(spark, source), gap_days)

def yield_projection_vs_actual(spark: SparkSession, source) -> DataFrame:
    """Latest yield projection per crop and season against the recorded harvest."""
    return harvest_plans.yield_projection_vs_actual(scan_tables(spark, source))

def smoothed_weekly_harvest(spark: SparkSession, source, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed weekly harvest per crop."""
    return harvest_plans.smoothed_weekly_harvest(scan_tables(spark, source), alpha)

def crop_picking_curve(spark: SparkSession, source) -> DataFrame:
    """Share of each crop's harvest per week after planting."""
    return harvest_plans.crop_picking_curve(scan_tables(spark, source))

def harvest_reporting_completeness(spark: SparkSession, source) -> DataFrame:
    """Share of each week's harvest known after each number of weeks."""
    return harvest_plans.harvest_reporting_completeness(scan_tables(spark, source))

def approx_yield_quantiles_by_crop(spark: SparkSession, source, accuracy: int = 10_000) -> DataFrame:
    """Approximate yield quantiles per crop."""
    return harvest_plans.approx_yield_quantiles_by_crop(scan_tables(spark, source), accuracy)

def stratified_line_sample(spark: SparkSession, source, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible per-crop sample of harvest lines."""
    return harvest_plans.stratified_line_sample(scan_tables(spark, source), fraction, seed)

def crop_cycle_timeline(spark: SparkSession, source) -> DataFrame:
    """Milestones of each crop cycle."""
    return cycle_plans.crop_cycle_timeline(scan_tables(spark, source))

def crop_maturity_stats(spark: SparkSession, source) -> DataFrame:
    """Days from planting to first harvest per crop."""
    return cycle_plans.crop_maturity_stats(scan_tables(spark, source))

def first_harvest_curve(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Share of each crop's plantings still waiting for a first harvest, by days since planting."""
    return cycle_plans.first_harvest_curve(scan_tables(spark, source), as_of)

def batch_land_condition(spark: SparkSession, source) -> DataFrame:
    """Each preparation batch with what the newest land survey said by then."""
    return cycle_plans.batch_land_condition(scan_tables(spark, source, surveys=True))

def crop_rotation_history(spark: SparkSession, source) -> DataFrame:
    """Cycles per partition in planting order with the preceding crop."""
    return cycle_plans.crop_rotation_history(scan_tables(spark, source))

def crop_sequence_yield(spark: SparkSession, source) -> DataFrame:
    """Yield per area of each crop after each preceding crop."""
    return cycle_plans.crop_sequence_yield(scan_tables(spark, source))

def duplicate_cycle_candidates(spark: SparkSession, source, max_days: int = 7) -> DataFrame:
    """Pairs of cycles that were probably entered twice."""
    return cycle_plans.duplicate_cycle_candidates(scan_tables(spark, source), max_days)

def partition_fallow_periods(spark: SparkSession, source) -> DataFrame:
    """Free stretches of days between the cycles of each partition."""
    return cycle_plans.partition_fallow_periods(scan_tables(spark, source))

def cycle_stage_snapshot(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The stage each cycle has reached on a day."""
    return cycle_plans.cycle_stage_snapshot(scan_tables(spark, source), as_of)

def stale_cycles(spark: SparkSession, source, as_of=None, idle_days: int = 60) -> DataFrame:
    """Idle cycles that were never uprooted."""
    return cycle_plans.stale_cycles(scan_tables(spark, source), as_of, idle_days)

def partition_overlaps(spark: SparkSession, source) -> DataFrame:
    """Partitions booked for several cycles at once."""
    return cycle_plans.partition_overlaps(scan_tables(spark, source))

def partition_utilization_by_year(spark: SparkSession, source) -> DataFrame:
    """Share of each year a partition was occupied."""
    return cycle_plans.partition_utilization_by_year(scan_tables(spark, source))

def prep_batch_lead_time(spark: SparkSession, source) -> DataFrame:
    """Days each preparation batch came before planting."""
    return cycle_plans.prep_batch_lead_time(scan_tables(spark, source))

def land_area_by_crop_year(spark: SparkSession, source) -> DataFrame:
    """Land area planted per crop and year."""
    return cycle_plans.land_area_by_crop_year(scan_tables(spark, source))

def upcoming_work_plan(spark: SparkSession, source, as_of=None, horizon_days: int = 28) -> DataFrame:
    """Planned field work of the coming weeks."""
    return cycle_plans.upcoming_work_plan(scan_tables(spark, source), as_of, horizon_days)

def activity_volume_by_week(spark: SparkSession, source) -> DataFrame:
    """Live field work per ISO week and raw action."""
    return cycle_plans.activity_volume_by_week(scan_tables(spark, source))

def approx_distinct_cycles_per_week(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """Approximate active cycles per calendar week."""
    return cycle_plans.approx_distinct_cycles_per_week(scan_tables(spark, source), rsd)

def approx_active_partitions_per_month(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """Approximate active partitions per month."""
    return cycle_plans.approx_active_partitions_per_month(scan_tables(spark, source), rsd)

def readiness_by_block(spark: SparkSession, source) -> DataFrame:
    """Ready and not-ready preparation batches per block."""
    return cycle_plans.readiness_by_block(scan_tables(spark, source))

def validate_event_lines(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Lines breaking basic rules, one row per line and rule.

    With ``target`` the quarantined lines with their reasons, the accepted lines and the counts per
    reason are written there and committed together.
    """
    tables = scan_tables(spark, source)
    if not target:
        return quality_plans.validate_event_lines(tables)
    run_id = new_run_id()
    quarantine = write_output(quality_plans.quarantined_lines(tables), target, "quarantined_lines", run_id)
    found = read_written(spark, quarantine.path, quarantine.fmt)
    commit(spark, target, [
        quarantine,
        write_output(quality_plans.accepted_lines(tables), target, "accepted_lines", run_id),
        write_output(quality_plans.validation_counts(found), target, "validation_counts", run_id),
    ])
    return found.select("line_id", "reason", "copies")

def dedupe_event_lines(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Each activity line once, as stored; with ``target``, written there in place of the last version."""
    lines = quality_plans.dedupe_event_lines(scan_tables(spark, source))
    if not target:
        return lines
    publish(spark, target, {"event_lines": lines})
    return read_output(spark, target, "event_lines")

def referential_integrity_report(spark: SparkSession, source) -> DataFrame:
    """Missing and dangling references per schema link."""
    return quality_plans.referential_integrity_report(scan_tables(spark, source))

def label_collisions(spark: SparkSession, source) -> DataFrame:
    """Partition labels shared by several partitions."""
    return quality_plans.label_collisions(scan_tables(spark, source))

def crop_name_variants(spark: SparkSession, source) -> DataFrame:
    """Crop names differing only in case, spacing or Unicode form."""
    return quality_plans.crop_name_variants(scan_tables(spark, source))

def crop_color_conflicts(spark: SparkSession, source) -> DataFrame:
    """Crop names whose rows disagree on colour."""
    return quality_plans.crop_color_conflicts(scan_tables(spark, source))

def late_lines_report(spark: SparkSession, source) -> DataFrame:
    """Lines keyed late or ahead, per month keyed."""
    return quality_plans.late_lines_report(scan_tables(spark, source))

def action_type_profile(spark: SparkSession, source) -> DataFrame:
    """Every stored action spelling with counts and standing."""
    return quality_plans.action_type_profile(scan_tables(spark, source))

def action_type_corrections(spark: SparkSession, source) -> DataFrame:
    """The standard action each other spelling stands for, with the work it hides."""
    return quality_plans.action_type_corrections(scan_tables(spark, source))

def block_partition_inventory(spark: SparkSession, source) -> DataFrame:
    """Partitions, names and area per block."""
    return quality_plans.block_partition_inventory(scan_tables(spark, source))


def publish_reports(spark: SparkSession, source, as_of=None, target: str | None = None, fmt: str = "csv") -> DataFrame:
    """Run the land-preparation and calendar jobs for one date and publish all four outputs.

    With ``target`` the outputs are written as one new version, committed together; rows per
    output are returned either way.
    """
    return publish_plans.publish_reports(scan_tables(spark, source), as_of, target, fmt)


def land_prep_history(spark: SparkSession, source, as_of_dates=(), target: str | None = None, days: int = 7) -> DataFrame:
    """The land-preparation report for each past date; with ``target``, backfilled per date.

    Dates already committed under ``target`` are skipped, so a stopped backfill resumes.
    """
    tables = scan_tables(spark, source)
    if target:
        history_plans.backfill_land_prep(tables, as_of_dates, target, days)
        return history_plans.read_land_prep_history(spark, target)
    return history_plans.land_prep_history(tables, as_of_dates, days)


def ingest_source_tables(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Read the seven source tables under declared types and our names; report rows per table.

    With ``target`` each typed table is written there as a new committed version, so report jobs
    can read the extracts instead of the database.
    """
    tables = scan_tables(spark, source)
    if target:
        run_id = new_run_id()
        written = [write_output(df, target, name, run_id, "parquet") for name, df in tables.items()]
        commit(spark, target, written)
        tables = FarmTables(**{name: read_output(spark, target, name) for name, _ in tables.items()})
    return quality_plans.table_counts(tables)


# The legend extraction statement: crop and colour of every live line with a known crop.
LEGEND_EXTRACT = """
SELECT crops.crop, crops.color_code
FROM event_lines
LEFT JOIN farm_events ON farm_events.event_id = event_lines.event_id
LEFT JOIN crops ON crops.crop_id = farm_events.crop_id
WHERE event_lines.is_active = 1 AND crops.crop IS NOT NULL
"""


def source_query_extract(spark: SparkSession, source, statement: str = LEGEND_EXTRACT) -> DataFrame:
    """Have the source evaluate ``statement`` and return its rows with named columns."""
    return scan_query(spark, source, statement)


def calendar_snapshot_merge(spark: SparkSession, source, as_of_dates=(), target: str | None = None) -> DataFrame:
    """Publish the activity calendar for each date in turn, merging only changed cells.

    ``target`` holds the published table; without one, a new folder under the session's
    checkpoint folder is used. Returns the published calendar after the last date.
    """
    tables = scan_tables(spark, source)
    if target is None:
        target = f"{checkpoint_root(spark)}/calendar-snapshot-{new_run_id()}"
    snapshot = incremental_plans.CalendarSnapshot(spark, target)
    for as_of in as_of_dates:
        snapshot.merge(calendar_plans.activity_calendar(tables, as_of))
    return snapshot.current()


def readiness_prediction(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Probability that the land of each cycle with an upcoming planting will be ready."""
    return model_plans.readiness_prediction(scan_tables(spark, source, surveys=True), as_of)


def harvest_forecast(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Weekly harvest forecast per crop for the coming weeks."""
    return model_plans.harvest_forecast(scan_tables(spark, source), as_of)
