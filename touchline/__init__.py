"""Football match analytics on Spark.

The package turns raw match, event and lineup records into bronze tables,
player, team, head-to-head and player-versus-opponent tables, minute-by-minute
match states and a win-probability model, pitch analytics (heat maps, pass
networks, shot maps) and live match state kept current by Structured Streaming.

Every operator is a function from DataFrames to a DataFrame, so the same code
runs on a laptop and on a cluster; nothing is collected to the Spark driver except
bounded metadata (a model version, a schema).

Layout:

* ``touchline.sources``   – explicit schemas, raw readers, table sinks.
* ``touchline.functions`` – column expressions (ids from paths, outcomes,
  rounding, pitch geometry).
* ``touchline.operators`` – generic, column-name driven building blocks
  (latest row per key, top-k, histograms, distribution summaries, profiles,
  stratified splits, merges, expectations).
* ``touchline.plans``     – the football jobs, one module per subject.
* ``touchline.streaming`` – the live pipeline.
"""

__version__ = "0.1.0"
