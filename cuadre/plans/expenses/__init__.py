"""Expense reports and their lines: listings, accounting loads and analyses."""
