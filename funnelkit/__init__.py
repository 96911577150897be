"""Funnel KPIs, plan-versus-actual reports and workbook audits for a recruiting firm, on Spark."""

__version__ = "0.1.0"
