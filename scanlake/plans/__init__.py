"""Named jobs: each takes ``(spark, base)`` with ``base`` a folder of tables."""
