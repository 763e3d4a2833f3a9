"""End-to-end jobs. Each takes a Spark session and the folder holding the input tables.

Jobs that must leave tables behind (daily demand, quarantine, plans, models,
predictions) write them under a run folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read
back, so downstream work starts from the stored table rather than the lineage.
"""
