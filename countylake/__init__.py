"""countylake: Spark jobs for county-level public-health data.

The package acquires public source files, loads them into timestamped history
tables, and derives county tables (deaths with nested urgent-care facilities,
case series, adjacency analytics) with the DataFrame API.

Layout:

* ``sources``   -- readers for the landing tables and raw file bodies
* ``functions`` -- column expressions (county codes, geometry, time, text)
* ``operators`` -- reusable DataFrame -> DataFrame building blocks
* ``sinks``     -- the lake: history, replace and partitioned tables
* ``plans``     -- the jobs, one function per job
* ``streaming`` -- Structured Streaming versions of the file and message jobs
"""

__all__ = ["config"]
