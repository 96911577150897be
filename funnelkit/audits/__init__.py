"""Audits of source records and workbooks that explain discrepancies between reports."""
