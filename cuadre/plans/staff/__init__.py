"""Employees, their contracts and their benefits."""
