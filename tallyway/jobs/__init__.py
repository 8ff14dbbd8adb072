"""Batch jobs that read from an input directory and write to an output directory.

Each job reads back and returns the data it wrote. Without an `output_dir`, it writes to a new scratch
directory under `spark.checkpoint.dir`. Every job is safe to rerun, including after an interruption.
"""
