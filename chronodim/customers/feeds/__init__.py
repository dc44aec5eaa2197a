"""Batch jobs for the CRM change feed."""
