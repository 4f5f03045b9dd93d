"""Reference SQL for the reports, one ``.sql`` file per report in the ``sql`` folder.

Each statement states what a report returns in plain SQL over the stored tables, registered
as views under their table names. The test suite runs them in DuckDB and compares the
answers with the Spark jobs; they are a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_queries(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Map of report name to its SQL text."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(folder.glob("*.sql"))}


QUERIES = load_queries()
