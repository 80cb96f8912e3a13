"""Scheduled jobs: ERP table landing and month-end close."""
