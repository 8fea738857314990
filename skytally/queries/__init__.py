"""Entry points for every analysis and job, each taking a Spark session and an input directory.

Queries run the library against a `skytally.sources.landing.DataFolder` with default parameters.
Jobs write to a new directory under `spark.checkpoint.dir` and return their output; the input
directory is never modified. The `sql` directory holds equivalent queries in plain DuckDB SQL.
"""

from datetime import datetime

# Default reference time, used in place of the current time.
AS_OF = datetime(2024, 2, 15, 6)

# Default location for charts.
FEATURED_CITY = "Quillaby Bay"
FEATURED_STATE = "CA"
