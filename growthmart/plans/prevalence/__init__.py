"""Prevalence reports by area, period and cohort that supplement the dashboard."""
