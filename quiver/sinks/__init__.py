"""Writers for the report formats.

All writers keep Spark's default save mode, ``errorifexists``: a job fails
rather than overwrite an existing output folder.  Pass ``mode`` to change it.
"""

from quiver.sinks.text import read_csv, read_written_lines, write_csv, write_lines, write_report, write_tuples

__all__ = ["read_csv", "read_written_lines", "write_csv", "write_lines", "write_report", "write_tuples"]
