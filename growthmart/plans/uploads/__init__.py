"""Ingestion of CSV register files uploaded by health posts."""
