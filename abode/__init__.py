"""Property search and neighborhood scoring on Spark.

The package turns logged chat requests and language-model answers into typed
search criteria, matches them against listing tables, joins listings to nearby
map nodes to count amenities and score rail access, and renders replies and
reports.  Everything is expressed with the DataFrame API so Catalyst plans it:

* ``sources``   fixed-schema readers and writers for the input tables
* ``functions`` column expressions (distance, conditions, JSON typing, text)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     whole jobs over a table folder, one per published query
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
