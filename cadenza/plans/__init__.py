"""End-to-end jobs over the catalogue tables; each query takes (spark, data_dir).

``data_dir`` is a folder holding ``tracks.parquet``, ``genre_tracks.parquet`` and
``period_events.parquet``. Jobs that store tables write them under the session's shared
work folder (``spark.checkpoint.dir``) and return what they stored, read back.
"""
