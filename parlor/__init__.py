"""Salon back-office analytics on Spark.

Reports, bookings, checkout, gift-card ledger, commissions, payroll and supply
forecasts expressed as DataFrame jobs over whole tables and request logs.
"""

from parlor.sources.tables import Tables, scan_tables

__all__ = ["Tables", "scan_tables"]
