"""Data quality checks for issues that distort reports: broken references, mismatched totals and suspicious claims."""
