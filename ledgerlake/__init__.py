"""ledgerlake: multi-tenant ERP, data-protection, plan and messaging jobs on Spark.

Every job is a DataFrame (or Structured Streaming) plan that runs over all tenants
at once.  Operators live in ``ledgerlake.operators``, column helpers in
``ledgerlake.functions``, table readers and writers in ``ledgerlake.sources``,
ready-to-run jobs over a folder of tables in ``ledgerlake.plans`` and streaming
jobs in ``ledgerlake.streaming``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
