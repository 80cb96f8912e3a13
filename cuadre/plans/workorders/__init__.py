"""Jobs for the work-order master table and its source spreadsheets."""
