"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is standard SQL over the input tables registered as views
under their own names. The test suite runs it on an embedded engine and compares the
result with the Spark job's output.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
STREAM_SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "streaming", "sql")


def _fragments() -> dict[str, str]:
    """Shared common-table expressions, spliced in where a file writes ``@name``."""
    with open(os.path.join(SQL_DIR, "_fragments.sql")) as fh:
        text = fh.read()
    parts, name, lines = {}, None, []
    for line in text.splitlines():
        if line.startswith("-- @"):
            if name:
                parts[name] = "\n".join(lines).strip()
            name, lines = line[4:].split(":")[0].strip(), []
        else:
            lines.append(line)
    if name:
        parts[name] = "\n".join(lines).strip()
    return parts


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    fragments = _fragments()
    out = {}
    files = [(SQL_DIR, f) for f in os.listdir(SQL_DIR)] + [(STREAM_SQL_DIR, f) for f in os.listdir(STREAM_SQL_DIR)]
    for folder, fname in sorted(files, key=lambda x: x[1]):
        if fname.endswith(".sql") and not fname.startswith("_"):
            with open(os.path.join(folder, fname)) as fh:
                text = fh.read()
            for name, body in fragments.items():
                text = text.replace(f"@{name}", body)
            out[fname[:-4]] = text
    return out
