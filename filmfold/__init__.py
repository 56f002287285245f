"""filmfold: Spark jobs that turn messy film sources into clean analytical tables.

The package reads scraped film records (one JSON object per page), a film
metadata extract kept as text, and a large ratings log. It cleans and
reconciles them into a ``movies`` table, counts ratings per level, profiles
data quality and loads the results to files or JDBC databases.

Subpackages:

* ``functions`` - column expressions (money, dates, durations, ids, JSON values)
* ``sources``   - readers, writers and the restartable batched loader
* ``operators`` - table-level DataFrame -> DataFrame building blocks
* ``plans``     - the film pipeline and the named reports built from operators
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
