"""reelstat: film and television catalogue analytics on Spark DataFrames.

The package loads the tab-separated title, rating, crew and people files of a
catalogue delivery into typed DataFrames, sets malformed lines aside, and
answers the catalogue's analytical questions (runtime statistics per genre,
acclaimed films, the best film of each decade and genre, prolific people)
with plain DataFrame plans that Catalyst optimises and Spark distributes.

Subpackages:

* ``sources``   - typed table readers, TSV line parsing, validation, ingestion
* ``functions`` - column expressions (decades, defaults, list splitting, flags)
* ``operators`` - reusable table operators (filters, explodes, joins, groupings)
* ``plans``     - the analytical queries and the whole-catalogue jobs
* ``streaming`` - Structured Streaming versions of ingestion and genre statistics

``python -m reelstat`` runs the whole report over a delivery (see ``reelstat.__main__``).
"""

