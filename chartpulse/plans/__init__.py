"""Named jobs: ``job(spark, base_dir) -> DataFrame`` over a folder of landed tables.

``charts``     chart-history questions, regional history and the chart ingest
``playlists``  playlist flattening, landing, changes and catalog merges/lookups
``posts``      post collection, matching posts to tracks, stored-post reports
``sentiment``  lexicon scores and their per-track summaries
``models``     TF-IDF, the classifier, and the comparison of the three labelers
``streams``    scoring and the streaming jobs over the posts topic

Most modules also hold ``*_SQL`` constants: the same results stated in SQL
over the landed tables, used by the tests as an independent check.
"""
