"""Read ERP tables and spreadsheets, and publish job outputs."""
