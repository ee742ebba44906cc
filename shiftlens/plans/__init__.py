"""Report plans: each module builds reports from the operators and exposes jobs
(``<report>_job(spark, tables_dir)``) that read the input tables under a base path.

Reports may ship a DuckDB statement, ``<report>.sql`` beside the modules, that states
the same result independently (see ``shiftlens.reference``).
"""

from shiftlens.reference import reference_sql, reference_sql_names

__all__ = ["reference_sql", "reference_sql_names"]
