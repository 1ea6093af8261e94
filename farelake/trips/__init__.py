"""Cleaning, enrichment and reporting for green taxi trips."""
