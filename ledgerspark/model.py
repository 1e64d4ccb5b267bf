"""Containers for the tables a job works on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerspark.functions.calendar import FiscalCalendar


@dataclass(frozen=True)
class MasterData:
    """The five master-data tables, one row per member, keyed by code."""

    company_codes: DataFrame
    gl_accounts: DataFrame
    cost_centers: DataFrame
    profit_centers: DataFrame
    document_types: DataFrame


@dataclass(frozen=True)
class Dimensions:
    """The warehouse dimensions: each master table with its surrogate key, plus the calendar."""

    company_code: DataFrame
    gl_account: DataFrame
    cost_center: DataFrame
    profit_center: DataFrame
    document_type: DataFrame
    fiscal_period: DataFrame
    calendar: FiscalCalendar

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_company_code": self.company_code,
            "dim_gl_account": self.gl_account,
            "dim_cost_center": self.cost_center,
            "dim_profit_center": self.profit_center,
            "dim_fiscal_period": self.fiscal_period,
            "dim_document_type": self.document_type,
        }
