"""starloom: dimensional data marts as composable PySpark DataFrame operators.

The library merges differently shaped operational sources, cleanses them with
quarantine and audit logs, assigns dense repeatable surrogate keys, keeps type 2
dimension history, loads star-schema facts and answers roll-up, pivot and
utilisation questions.  A care-home bed-occupancy mart is the worked example
(``starloom.plans``).

Packages:

- ``starloom.functions``: scalar Column expressions (case folding, date parsing,
  exact percentages).
- ``starloom.operators``: domain-neutral DataFrame operators (keys, quality
  checks, dimensions, history, facts, OLAP, approximate aggregates, trends).
- ``starloom.sources``: declared-schema scans and table sinks.
- ``starloom.plans``: the occupancy mart and its reports, built from operators.
- ``starloom.streaming``: Structured Streaming versions of the admission jobs.
"""

__version__ = "0.1.0"
