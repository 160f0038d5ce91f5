"""Jobs: each reads the tables from one folder and runs one analysis with its
default parameters. A job takes (spark, tables_dir) and returns a DataFrame;
the analyses themselves take DataFrames and parameters (see `tillroll.plans`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import (
    baskets,
    catalogue,
    corrected_sales,
    customer_analytics,
    data_quality,
    gap_repair,
    ingest,
    live_store_days as store_day_changes,
    loads,
    models,
    month_ledger,
    recommendations,
    reports,
    returns,
    shopping_habits,
    sketches,
    store_analytics,
    store_versions,
    stored_quantiles,
    text_reports,
)
from tillroll.session import run_folder
from tillroll.sources.tables import read_items, read_returns, read_sales, read_sales_lines, read_store_lines, read_stores


def top_stores_by_net_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_stores_by_net_paid(read_sales(spark, tables_dir))


def top_items_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_items_by_quantity(read_sales(spark, tables_dir))


def top_days_by_net_paid_inc_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_days_by_net_paid_inc_tax(read_sales(spark, tables_dir))


def top_stores_by_floor_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_stores_by_floor_space(read_sales(spark, tables_dir), read_stores(spark, tables_dir))


def top_stores_by_floor_space_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_stores_by_floor_space(
        read_sales(spark, tables_dir), read_stores(spark, tables_dir), selection="as_written"
    )


def daily_sales_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_sales_counts(read_sales(spark, tables_dir))


def store_net_paid_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_net_paid_totals(read_sales(spark, tables_dir))


def item_quantity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.item_quantity_totals(read_sales(spark, tables_dir))


def daily_net_paid_inc_tax_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_net_paid_inc_tax_totals(read_sales(spark, tables_dir))


def store_floor_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_floor_space(read_stores(spark, tables_dir))


def store_totals_with_floor_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_totals_with_floor_space(read_sales(spark, tables_dir), read_stores(spark, tables_dir))


def _text_report_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    run = run_folder(spark, job)
    return f"{run}/report", f"{run}/work"


def top_stores_by_net_paid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, work = _text_report_folders(spark, "top_stores_by_net_paid_report")
    return text_reports.store_net_paid_report(spark, read_sales_lines(spark, tables_dir), out, work).result


def top_items_by_quantity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, work = _text_report_folders(spark, "top_items_by_quantity_report")
    return text_reports.item_quantity_report(spark, read_sales_lines(spark, tables_dir), out, work).result


def top_days_by_net_paid_inc_tax_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, work = _text_report_folders(spark, "top_days_by_net_paid_inc_tax_report")
    return text_reports.day_net_paid_inc_tax_report(spark, read_sales_lines(spark, tables_dir), out, work).result


def daily_sales_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, work = _text_report_folders(spark, "daily_sales_counts_report")
    return text_reports.daily_counts_report(spark, read_sales_lines(spark, tables_dir), out, work).result


def top_stores_by_floor_space_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, work = _text_report_folders(spark, "top_stores_by_floor_space_report")
    return text_reports.floor_space_report(
        spark, read_sales_lines(spark, tables_dir), read_store_lines(spark, tables_dir), out, work
    ).result


def ingest_store_sales_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_sales_lines(spark, tables_dir).select("file_name", "line_number", "value")
    run = ingest.ingest_sales_text(spark, lines, run_folder(spark, "ingest_store_sales_text"))
    return run.accepted


def sales_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.sales_line_rejects(read_sales_lines(spark, tables_dir))


def ingest_store_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = ingest.ingest_store_text(spark, read_store_lines(spark, tables_dir), run_folder(spark, "ingest_store_text"))
    return run.accepted


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sales(spark, tables_dir)


def store_daily_net_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.store_daily_net_paid(_sales(spark, tables_dir))


def store_running_net_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.store_running_net_paid(_sales(spark, tables_dir))


def daily_store_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.daily_store_rank(_sales(spark, tables_dir))


def top_items_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.top_items_per_store(_sales(spark, tables_dir))


def monthly_net_paid_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.monthly_net_paid_by_store(_sales(spark, tables_dir))


def yearly_store_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.yearly_store_growth(_sales(spark, tables_dir))


def store_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.store_revenue_share(_sales(spark, tables_dir))


def net_paid_per_floor_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.net_paid_per_floor_space(_sales(spark, tables_dir), read_stores(spark, tables_dir))


def net_paid_rollup_by_state_store_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.net_paid_rollup_by_state_store_year(_sales(spark, tables_dir), read_stores(spark, tables_dir))


def net_paid_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.net_paid_by_city(_sales(spark, tables_dir), read_stores(spark, tables_dir))


def daily_counts_with_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.daily_counts_with_gaps(_sales(spark, tables_dir))


def moving_average_daily_net_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.moving_average_daily_net_paid(_sales(spark, tables_dir))


def store_day_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.store_day_anomalies(_sales(spark, tables_dir))


def loss_making_lines_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.loss_making_lines_by_store(_sales(spark, tables_dir))


def promotion_effect_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.promotion_effect_by_store(_sales(spark, tables_dir))


def ticket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_analytics.ticket_totals(_sales(spark, tables_dir))


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_analytics.basket_size_histogram(_sales(spark, tables_dir))


def customer_spend_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_analytics.customer_spend_totals(_sales(spark, tables_dir))


def top_customers_by_net_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_analytics.top_customers_by_net_paid(_sales(spark, tables_dir))


def distinct_customers_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_analytics.distinct_customers_per_store(_sales(spark, tables_dir))


def sales_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality.sales_null_profile(_sales(spark, tables_dir))


def orphan_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality.orphan_store_sales(_sales(spark, tables_dir), read_stores(spark, tables_dir))


def stores_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality.stores_without_sales(_sales(spark, tables_dir), read_stores(spark, tables_dir))


def duplicate_sale_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality.duplicate_sale_rows(_sales(spark, tables_dir))


def conflicting_sale_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality.conflicting_sale_keys(_sales(spark, tables_dir))


def amount_consistency_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality.amount_consistency_violations(_sales(spark, tables_dir))


def deduplicated_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality.deduplicated_store_sales(
        _sales(spark, tables_dir), run_folder(spark, "deduplicated_store_sales"))


def store_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality.store_key_conflicts(read_stores(spark, tables_dir))


def current_store_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality.current_store_versions(read_stores(spark, tables_dir))


def approx_distinct_customers_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_per_store(_sales(spark, tables_dir))


def approx_distinct_items_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_items_per_day(_sales(spark, tables_dir))


def approx_net_paid_quantiles_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_net_paid_quantiles_per_store(_sales(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_items(_sales(spark, tables_dir))


def sample_sales_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.sample_sales_by_store(_sales(spark, tables_dir))


def frequent_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.frequent_item_pairs(_sales(spark, tables_dir))


def frequent_item_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.frequent_item_sets(_sales(spark, tables_dir))


def item_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.item_association_rules(_sales(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_segments(_sales(spark, tables_dir))


def daily_net_paid_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.daily_net_paid_forecast(_sales(spark, tables_dir))


def customer_return_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_return_propensity(_sales(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.late_arrival_report(read_sales_lines(spark, tables_dir))


def sales_by_month_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.sales_by_month_partitioned_write(
        _sales(spark, tables_dir), run_folder(spark, "sales_by_month_partitioned_write"))


LOAD_RUNS = 4


def append_sales_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every extract file in a few runs, oldest files first, each run committed once."""
    lines = read_sales_lines(spark, tables_dir)
    table = run_folder(spark, "append_sales_drops")
    files = lines.select("file_name").distinct().count()
    per_run = max(1, -(-files // LOAD_RUNS))
    while loads.load_new_files(spark, lines, table, per_run):
        pass
    return loads.read_loaded_sales(spark, table)


def merge_sales_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the extract lines year of arrival by year of arrival, then read the merged table."""
    lines = read_sales_lines(spark, tables_dir)
    table = run_folder(spark, "merge_sales_corrections")
    arrival_year = F.year("loaded_at")
    years = [r[0] for r in lines.select(arrival_year.alias("y")).distinct().orderBy("y").collect()]
    for y in years:
        loads.merge_corrections(spark, lines.where(arrival_year == y), table)
    return loads.read_corrections(spark, table)


def store_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the current rows of the raw store extract into the store history.

    The load date is the day after the latest date the history mentions.
    """
    history = read_stores(spark, tables_dir)
    run = run_folder(spark, "store_history_merge")
    loaded = ingest.ingest_store_text(spark, read_store_lines(spark, tables_dir), f"{run}/extract")
    extract = loaded.accepted.where(F.col("s_rec_end_date").isNull())
    last = history.agg(F.max(F.greatest("s_rec_start_date", "s_rec_end_date"))).first()[0]
    return loads.store_history_merge(history, extract, F.date_add(F.lit(last), 1))


def top_stores_by_net_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.top_stores_by_net_profit(_sales(spark, tables_dir))


def weekday_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_analytics.weekday_sales_profile(_sales(spark, tables_dir))


def store_sales_with_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.store_sales_with_returns(_sales(spark, tables_dir), read_returns(spark, tables_dir))


def category_sales_and_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.category_sales_and_returns(
        _sales(spark, tables_dir), read_returns(spark, tables_dir), read_items(spark, tables_dir))


def return_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.return_audit(read_returns(spark, tables_dir), _sales(spark, tables_dir))


def item_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.item_abc_classes(_sales(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.customer_cohort_retention(_sales(spark, tables_dir))


def sales_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.sales_wide_table(
        _sales(spark, tables_dir), read_stores(spark, tables_dir), read_items(spark, tables_dir),
        run_folder(spark, "sales_wide_table"))


def restated_store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrected_sales.restated_store_days(read_sales_lines(spark, tables_dir))


def nightly_store_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "nightly_store_day_totals")
    return corrected_sales.nightly_store_day_totals(
        spark, read_sales_lines(spark, tables_dir), read_store_lines(spark, tables_dir), f"{run}/lines", f"{run}/output"
    ).store_days


def item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations.item_recommendations(_sales(spark, tables_dir))


def sales_with_store_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_versions.sales_with_store_version(
        _sales(spark, tables_dir), read_stores(spark, tables_dir), run_folder(spark, "sales_with_store_version"))


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shopping_habits.purchase_sequences(_sales(spark, tables_dir))


def store_customer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shopping_habits.store_customer_overlap(_sales(spark, tables_dir))


def store_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shopping_habits.store_level_shifts(_sales(spark, tables_dir))


def sales_gap_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gap_repair.sales_gap_repair(_sales(spark, tables_dir), run_folder(spark, "sales_gap_repair"))


def store_month_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post the extract lines in two loads, those of the first half of the time first, then write the ledger."""
    lines = read_sales_lines(spark, tables_dir)
    run = run_folder(spark, "store_month_ledger")
    first, last = lines.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is not None:
        month_ledger.post_lines(spark, lines.where(F.col("loaded_at") <= F.lit(first + (last - first) / 2)), f"{run}/table")
        month_ledger.post_lines(spark, lines, f"{run}/table")
    return month_ledger.write_ledger(spark, f"{run}/table", f"{run}/ledger")


def live_store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the extract lines year of arrival by year of arrival, then read the store days."""
    lines = read_sales_lines(spark, tables_dir)
    table = run_folder(spark, "live_store_days")
    arrival_year = F.year("loaded_at")
    for (year,) in lines.select(arrival_year.alias("year")).distinct().orderBy("year").collect():
        store_day_changes.apply_lines(spark, lines.where(arrival_year.eqNullSafe(F.lit(year))), table, str(year))
    return store_day_changes.read_store_days(spark, table)


def trailing_net_paid_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "trailing_net_paid_quantiles")
    stored_quantiles.add_sales(_sales(spark, tables_dir), f"{run}/table", "all", f"{run}/work")
    return stored_quantiles.trailing_quantiles(spark, f"{run}/table")


def returns_from_oldest_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.returns_from_oldest_sales(_sales(spark, tables_dir), read_returns(spark, tables_dir))
