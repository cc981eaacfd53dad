"""Command line: ``python -m supplycast <job> <tables_dir> [output_dir]``.

Runs one job on the tables in ``tables_dir`` and writes the result as Parquet to
``output_dir`` (or prints the first rows). ``python -m supplycast list`` lists the jobs.
"""

import sys

from supplycast.plans.catalog import JOBS
from supplycast.session import build_session


def main(argv: list[str]) -> int:
    if not argv or argv[0] == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        return 2
    spark = build_session()
    df = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("overwrite").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
