"""The warehouse's layers over one folder of raw tables, built lazily and once.

``Warehouse(spark, source_dir)`` reads the six raw extract tables from
``source_dir`` and exposes the cleaned tables and the star schema as
DataFrames.  Each layer is built on first use and reused by everything that
needs it within the run; surrogate-key steps checkpoint their result, so reuse
does not repeat the numbering.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.schemas import GOLD, SILVER
from strata.session import resolve_as_of, run_concurrently
from strata.sources.tables import conform, read_raw, read_raw_tables


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str, as_of: _dt.datetime | str | None = None,
                 raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = resolve_as_of(spark, as_of)
        self._raw = raw

    def adopt(self, frames: dict[str, DataFrame]) -> None:
        """Use already built (for instance stored) frames for the named layers,
        e.g. ``{"silver_sales": df, "dim_products": df2}``."""
        for name, df in frames.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise AttributeError(f"unknown warehouse layer {name}")
            self.__dict__[name] = df

    # Raw layer
    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        return self._raw if self._raw is not None else read_raw_tables(self.spark, self.source_dir)

    def raw_table(self, name: str) -> DataFrame:
        if self._raw is not None:
            return self._raw[name]
        return read_raw(self.spark, self.source_dir, name)

    # Cleaned layer
    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.raw_table("crm_cust_info"), self.as_of)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.raw_table("crm_prd_info"), self.as_of)

    @cached_property
    def silver_sales(self) -> DataFrame:
        return silver.silver_sales(self.raw_table("crm_sales_details"), self.as_of)

    @cached_property
    def silver_demographics(self) -> DataFrame:
        return silver.silver_demographics(self.raw_table("erp_cust_az12"), self.as_of)

    @cached_property
    def silver_locations(self) -> DataFrame:
        return silver.silver_locations(self.raw_table("erp_loc_a101"), self.as_of)

    @cached_property
    def silver_categories(self) -> DataFrame:
        return silver.silver_categories(self.raw_table("erp_px_cat_g1v2"), self.as_of)

    def silver_tables(self) -> dict[str, DataFrame]:
        """Cleaned tables with their declared types, by the raw table they come from."""
        tables = {
            "crm_cust_info": self.silver_customers,
            "crm_prd_info": self.silver_products,
            "crm_sales_details": self.silver_sales,
            "erp_cust_az12": self.silver_demographics,
            "erp_loc_a101": self.silver_locations,
            "erp_px_cat_g1v2": self.silver_categories,
        }
        return {name: conform(df, SILVER[name]) for name, df in tables.items()}

    # Star schema
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.silver_customers, self.silver_demographics, self.silver_locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver_products, self.silver_categories)

    def build_dimensions(self) -> None:
        """Build both dimensions, side by side (their numbering jobs are independent)."""
        run_concurrently({"dim_customers": lambda: self.dim_customers, "dim_products": lambda: self.dim_products})

    @cached_property
    def fact_sales(self) -> DataFrame:
        self.build_dimensions()
        return gold.fact_sales(self.silver_sales, self.dim_products, self.dim_customers)

    def gold_tables(self) -> dict[str, DataFrame]:
        """The star schema with its declared types."""
        self.build_dimensions()
        return {name: conform(getattr(self, name), schema) for name, schema in GOLD.items()}
