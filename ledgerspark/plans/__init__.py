"""Jobs: read the source tables of a folder, run operators, write or return results.

Each report job takes ``(spark, source_dir)`` and returns a lazy DataFrame.
Each loading job also takes an optional warehouse folder; without one it
writes under a fresh folder inside the session's shared checkpoint
directory (``spark.checkpoint.dir``), and it returns the rows it wrote,
read back from storage.
"""
