"""courtline: basketball lineup analytics on Spark.

From landed play-by-play, rotation and box-score feeds, courtline works out
which five players were on court at every moment of every game, attributes
scoring to those stints and rolls them up into lineup, player and game
ratings, leaderboards, data-quality audits and incremental loads.

Layout:

* ``sources``   -- feed schemas, landed-file readers, stored tables, CSV export
* ``functions`` -- column expressions (clock parsing, rounding, ids, keys)
* ``operators`` -- DataFrame -> DataFrame building blocks (temporal joins,
  normalisation, validation, lineups, substitutions, stint statistics)
* ``plans``     -- composed analyses over a feed folder (views, reports, audits)
* ``jobs``      -- jobs that write stored tables (ingest, rebuild, backfill)
* ``streaming`` -- Structured Streaming versions of event landing and live stats
"""

__version__ = "0.1.0"
