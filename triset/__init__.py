"""Batch clustering of large point tables on Spark.

Points are split into random rounds of exact size. The first round seeds the
main clusters with k-means after an over-clustering outlier screen; every later
point goes to the nearest main cluster, else a small side cluster, else is held
back, by a distance scaled by each cluster's spread. Clusters are carried only
as (count, per-dimension sum, per-dimension sum of squares), so every update is
an associative aggregate. Evaluation functions match found clusters with known
labels and report precision, recall, F1 and accuracy.

Sub-packages:

* ``sources``    -- readers and validators for the input tables
* ``functions``  -- column expressions (feature checks, centre/spread, distances)
* ``operators``  -- DataFrame operators (rounds, routing, summaries, k-means, merges, evaluation)
* ``plans``      -- whole jobs over a folder of tables, one function per job
* ``streaming``  -- Structured Streaming jobs over arriving observations
"""

FEATURES = 10
