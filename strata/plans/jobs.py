"""Job entry points: each takes a session and the folder of raw tables.

These are what a scheduler (or ``python -m strata``) runs.  Each builds the
layers it needs with :class:`~strata.plans.warehouse.Warehouse`, applies one
cleaning step, check or report, and returns the result as a DataFrame.  Jobs
that produce a table write it to the warehouse store first and return the
stored copy.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, outlook, pipeline, product_history, quality, reports
from strata.plans.warehouse import Warehouse
from strata.schemas import SILVER
from strata.sources.extracts import ExtractBatch, checked_lines, file_audit
from strata.sources.files import read_extract_files
from strata.sources.storage import TableStore
from strata.sources.tables import conform, read_raw_tables, read_table

AsOf = _dt.datetime | str | None


def _store_silver(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    return TableStore(spark).replace("silver", table, conform(df, SILVER[table]))


# Cleaned layer -----------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write and return the cleaned customers."""
    return _store_silver(spark, "crm_cust_info", Warehouse(spark, source_dir, as_of).silver_customers)


def silver_products(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write and return the cleaned product versions."""
    return _store_silver(spark, "crm_prd_info", Warehouse(spark, source_dir, as_of).silver_products)


def silver_sales(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write and return the cleaned order lines."""
    return _store_silver(spark, "crm_sales_details", Warehouse(spark, source_dir, as_of).silver_sales)


def silver_demographics(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write and return the cleaned ERP demographics."""
    return _store_silver(spark, "erp_cust_az12", Warehouse(spark, source_dir, as_of).silver_demographics)


def silver_locations(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write and return the cleaned ERP countries."""
    return _store_silver(spark, "erp_loc_a101", Warehouse(spark, source_dir, as_of).silver_locations)


def silver_categories(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write and return the cleaned product categories."""
    return _store_silver(spark, "erp_px_cat_g1v2", Warehouse(spark, source_dir, as_of).silver_categories)


# Star schema -------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return Warehouse(spark, source_dir, as_of).dim_customers


def dim_products(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return Warehouse(spark, source_dir, as_of).dim_products


def fact_sales(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return Warehouse(spark, source_dir, as_of).fact_sales


def fact_sales_enriched(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write and return the wide reporting table."""
    w = Warehouse(spark, source_dir, as_of)
    w.build_dimensions()
    wide = gold.fact_sales_enriched(w.silver_sales, w.dim_products, w.dim_customers)
    return TableStore(spark).replace("gold", "fact_sales_enriched", wide)


# Checks on the cleaned layer ---------------------------------------------------

def check_customer_pk(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_customer_pk(Warehouse(spark, source_dir, as_of).silver_customers)


def check_customer_key_spaces(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_customer_key_spaces(Warehouse(spark, source_dir, as_of).silver_customers)


def profile_marital_status(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.profile_marital_status(Warehouse(spark, source_dir, as_of).silver_customers)


def check_product_pk(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_product_pk(Warehouse(spark, source_dir, as_of).silver_products)


def check_product_name_spaces(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_product_name_spaces(Warehouse(spark, source_dir, as_of).silver_products)


def check_product_cost(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_product_cost(Warehouse(spark, source_dir, as_of).silver_products)


def profile_product_line(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.profile_product_line(Warehouse(spark, source_dir, as_of).silver_products)


def check_product_date_order(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_product_date_order(Warehouse(spark, source_dir, as_of).silver_products)


def check_raw_due_date(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_raw_due_date(Warehouse(spark, source_dir, as_of).raw_table("crm_sales_details"))


def check_sales_date_order(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_sales_date_order(Warehouse(spark, source_dir, as_of).silver_sales)


def check_sales_consistency(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_sales_consistency(Warehouse(spark, source_dir, as_of).silver_sales)


def check_birthdate_range(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return quality.check_birthdate_range(w.silver_demographics, w.as_of)


def profile_gender(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.profile_gender(Warehouse(spark, source_dir, as_of).silver_demographics)


def profile_country(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.profile_country(Warehouse(spark, source_dir, as_of).silver_locations)


def check_category_spaces(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_category_spaces(Warehouse(spark, source_dir, as_of).silver_categories)


def profile_maintenance(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.profile_maintenance(Warehouse(spark, source_dir, as_of).silver_categories)


def check_product_category_orphans(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return quality.check_product_category_orphans(w.silver_products, w.silver_categories)


# Checks on the star schema -----------------------------------------------------

def check_customer_key_unique(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_customer_key_unique(Warehouse(spark, source_dir, as_of).dim_customers)


def check_product_key_unique(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_product_key_unique(Warehouse(spark, source_dir, as_of).dim_products)


def check_customer_id_unique(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_customer_id_unique(Warehouse(spark, source_dir, as_of).dim_customers)


def check_product_number_unique(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_product_number_unique(Warehouse(spark, source_dir, as_of).dim_products)


def check_fact_date_order(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_fact_date_order(Warehouse(spark, source_dir, as_of).fact_sales)


def check_fact_orphans(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return quality.check_fact_orphans(w.fact_sales, w.dim_customers, w.dim_products)


# Raw-layer audits --------------------------------------------------------------

def check_text_lengths(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.check_text_lengths(Warehouse(spark, source_dir, as_of).raw)


def profile_raw_code_values(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.profile_raw_code_values(Warehouse(spark, source_dir, as_of).raw)


# Reports -----------------------------------------------------------------------

def order_totals(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.order_totals(Warehouse(spark, source_dir, as_of).silver_sales)


def reconcile_sales_counts(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return reports.reconcile_sales_counts(w.raw_table("crm_sales_details"), w.silver_sales, w.fact_sales,
                                          gold.fact_rows_per_line(w.silver_sales, w.dim_products, w.dim_customers))


def new_customers_by_month(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return reports.new_customers_by_month(w.silver_customers, w.silver_sales)


def customer_match_rates(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return reports.customer_match_rates(w.silver_customers, w.silver_demographics, w.silver_locations)


def report_customer_behavior(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return reports.report_customer_behavior(w.fact_sales, w.dim_customers)


def report_product_performance(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return reports.report_product_performance(w.fact_sales, w.dim_products)


def report_sales_trends(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.report_sales_trends(Warehouse(spark, source_dir, as_of).fact_sales)


def sales_by_country_category(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return reports.sales_by_country_category(w.fact_sales, w.dim_customers, w.dim_products)


def category_share_of_sales(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return reports.category_share_of_sales(w.fact_sales, w.dim_products)


def top_products_by_revenue(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return reports.top_products_by_revenue(w.fact_sales, w.dim_products)


def product_yearly_performance(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return reports.product_yearly_performance(w.fact_sales, w.dim_products)


def customers_by_country(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.customers_by_country(Warehouse(spark, source_dir, as_of).dim_customers)


def shipping_delay_by_month(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.shipping_delay_by_month(Warehouse(spark, source_dir, as_of).silver_sales)


def customer_cohort_retention(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.customer_cohort_retention(Warehouse(spark, source_dir, as_of).fact_sales)


def report_category_margin_by_month(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Monthly sales, cost at current product cost and margin per category."""
    w = Warehouse(spark, source_dir, as_of)
    return reports.report_category_margin_by_month(w.fact_sales, w.dim_products)


def report_customer_segments(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Customers, buyers, orders and sales per country, gender and age band."""
    w = Warehouse(spark, source_dir, as_of)
    return reports.report_customer_segments(w.fact_sales, w.dim_customers, w.as_of)


def report_repeat_purchase_rate(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Buying customers per month and the share who had bought in an earlier month."""
    return reports.report_repeat_purchase_rate(Warehouse(spark, source_dir, as_of).fact_sales)


def approx_customers_per_month(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.approx_customers_per_month(Warehouse(spark, source_dir, as_of).fact_sales)


def approx_sales_quantiles_by_category(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return reports.approx_sales_quantiles_by_category(w.fact_sales, w.dim_products)


def heavy_hitter_products(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.heavy_hitter_products(Warehouse(spark, source_dir, as_of).silver_sales)


def products_bought_together(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reports.products_bought_together(Warehouse(spark, source_dir, as_of).silver_sales)


def forecast_category_sales(spark: SparkSession, source_dir: str, as_of: AsOf = None,
                            first_month: _dt.date | None = None) -> DataFrame:
    """Monthly sales forecast per category for twelve months from ``first_month``, by default the first that begins after the run."""
    w = Warehouse(spark, source_dir, as_of)
    if first_month is None:
        begun = w.as_of > _dt.datetime(w.as_of.year, w.as_of.month, 1)
        first_month = _dt.date(w.as_of.year + w.as_of.month // 12, w.as_of.month % 12 + 1, 1) if begun else w.as_of.date()
    return reports.forecast_category_sales(w.fact_sales, w.dim_products, first_month)


def fact_sales_at_order_date(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return product_history.fact_sales_at_order_date(
        w.silver_sales, product_history.product_versions(w.raw_table("crm_prd_info")))


def report_product_cost_changes(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = Warehouse(spark, source_dir, as_of)
    return product_history.report_product_cost_changes(
        product_history.product_versions(w.raw_table("crm_prd_info")), w.silver_sales)


def explain_revenue_changes(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """What repairs and repeated matches add to, or take from, the amounts that the CRM sent."""
    w = Warehouse(spark, source_dir, as_of)
    w.build_dimensions()
    return reports.explain_revenue_changes(w.raw_table("crm_sales_details"), w.dim_products, w.dim_customers)


def predict_returning_customers(spark: SparkSession, source_dir: str, as_of: AsOf = None, first_day: _dt.date | None = None) -> DataFrame:
    """Chance of every past customer to order within 90 days of ``first_day``, by default the day of the run."""
    w = Warehouse(spark, source_dir, as_of)
    return outlook.predict_returning_customers(w.silver_sales, first_day or w.as_of.date())


def recommend_products(spark: SparkSession, source_dir: str, as_of: AsOf = None, first_day: _dt.date | None = None) -> DataFrame:
    """Ten products to offer every customer, judged by what was ordered before ``first_day``, by default the day of the run."""
    w = Warehouse(spark, source_dir, as_of)
    return outlook.recommend_products(w.silver_sales, first_day or w.as_of.date())


# Raw extract files -------------------------------------------------------------

def _extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "extract_lines")


def load_bronze(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Parse every extract file into the typed raw tables; report loaded and rejected lines."""
    return pipeline.load_bronze(spark, _extract_lines(spark, source_dir))


def load_bronze_files(spark: SparkSession, extract_root: str, as_of: AsOf = None) -> DataFrame:
    """Like :func:`load_bronze`, reading the extract CSV files under ``extract_root``
    (``<system>/<kind>_<yyyymmdd>_....csv``) instead of a table of lines."""
    return pipeline.load_bronze(spark, read_extract_files(spark, extract_root))


def parse_sales_extract(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Typed order lines of every sales extract file within the bad-line limit."""
    return ExtractBatch(_extract_lines(spark, source_dir), kinds=["sales_details"]).typed_rows("sales_details", with_position=True)


def reject_extract_lines(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write and return the quarantine list of unparseable extract lines."""
    with ExtractBatch(_extract_lines(spark, source_dir)) as batch:
        return TableStore(spark).replace("bronze", pipeline.QUARANTINE_TABLE, batch.rejected_lines())


def report_late_extract_lines(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per accepted sales extract file: lines, lines more than two weeks late, largest delay."""
    return reports.report_late_extract_lines(ExtractBatch(_extract_lines(spark, source_dir), kinds=["sales_details"]))


def extract_file_audit(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per extract file: kind, date, data lines, bad lines and whether it was accepted."""
    return file_audit(checked_lines(_extract_lines(spark, source_dir)))


# Loads -------------------------------------------------------------------------

def load_silver(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rebuild the six cleaned tables from the raw tables in ``source_dir``."""
    return pipeline.load_silver(spark, read_raw_tables(spark, source_dir), as_of)


def build_gold(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Store and publish the star schema built from the raw tables in ``source_dir``."""
    return pipeline.build_gold(spark, Warehouse(spark, source_dir, as_of))


def warehouse_catalogue(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Store cleaned tables and star schema for later sessions, and list every stored column."""
    return pipeline.store_warehouse(spark, Warehouse(spark, source_dir, as_of))


def quality_report(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Offending-row count of every data-quality check."""
    return pipeline.quality_report(Warehouse(spark, source_dir, as_of))


def refresh_warehouse(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    """Full refresh: extract files to raw tables, then cleaning, star schema and checks."""
    return pipeline.refresh_warehouse(spark, _extract_lines(spark, source_dir),
                                      read_raw_tables(spark, source_dir), as_of)
