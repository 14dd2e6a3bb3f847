"""Named jobs: each reads the monitoring tables under a root folder and
returns one result DataFrame. Signature: ``job(spark, root) -> DataFrame``."""
