"""Ready-to-run jobs: each takes (spark, folder of stored tables) and returns a DataFrame.

Jobs that change state write their new snapshots, rejects and audit events under a fresh
folder in the cluster's shared ``spark.checkpoint.dir`` and return the per-request outcomes.
"""
