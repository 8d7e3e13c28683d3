"""Longitudinal per-child reports for follow-up care."""
