"""Jobs that write outputs.

Each public job takes a SparkSession, a data directory and an `output_dir`, and returns its main result. If
`output_dir` is omitted, the job writes to a new directory under `spark.checkpoint.dir`. Jobs can safely be rerun
with the same `output_dir`, including after an interrupted run.
"""
