"""Jobs: read the stored tables of a folder, run operators, return or write results.

Every job takes ``(spark, base_dir)`` plus keyword parameters with defaults.
``as_of`` stands in for the wall clock; it defaults to ``REPORT_DATE`` so that
a run can be repeated with the same answer.
"""

import datetime as dt

# Default "today" of reports when the caller gives none.
REPORT_DATE = dt.date(2024, 6, 30)
