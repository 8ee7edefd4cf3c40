"""Named jobs over the landed tables.

Every job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the ``<table>.parquet`` inputs. Builders named ``build_*``
are pure DataFrame functions reused by downstream jobs; the job functions
add the scans and the sinks their stage owns.
"""
