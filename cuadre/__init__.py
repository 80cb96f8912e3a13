"""Travel-advance ledger, staff and work-order reporting on Spark."""

__version__ = "0.1.0"
