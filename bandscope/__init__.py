"""bandscope: broadband market, speed, subsidy and reliability analytics on Spark.

Sub-packages:

* ``functions``  column expressions shared by every job (rounding, safe ratios, code labels)
* ``sources``    readers for the raw input tables and landed files
* ``sinks``      writers for published tables and export payloads
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      the published jobs, composed from operators
* ``streaming``  Structured Streaming versions of the ingest and refresh jobs
"""

__version__ = "0.1.0"
