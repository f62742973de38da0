"""Bronze, silver and gold tables of renewable-energy data on open-source Spark."""

__version__ = "0.1.0"
