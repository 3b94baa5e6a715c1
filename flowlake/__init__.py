"""flowlake: batch and streaming data jobs on Spark DataFrames.

Subpackages:

- ``functions``: column expressions (text cleaning, number parsing, JSON).
- ``operators``: DataFrame-to-DataFrame steps (profiles, joins, rules).
- ``sources``: files, topics, JDBC, versioned tables and cursors.
- ``streaming``: event-time windows, multi-sink delivery, query runners.
- ``plans``: the jobs themselves (retail, units, sensors, athletes, lake).
"""

__version__ = "0.1.0"
