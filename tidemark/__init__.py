"""tidemark: incremental CRM warehouse analytics on Spark.

The package loads changed records from source exports by high-water mark,
lands them as text, types them, keeps the current row per entity, builds an
account dimension, an opportunity fact and a daily snapshot, runs
severity-tiered data-quality checks and answers sales-pipeline questions.
Every step is a DataFrame operator, so Catalyst plans and Spark distributes it.

Layout:

- ``functions``: column expressions (guarded casts, text rendering).
- ``sources``: object field contracts, table loading, the versioned table store.
- ``operators``: generic DataFrame -> DataFrame building blocks.
- ``plans``: the CRM models, checks, analytics and the two jobs.
- ``streaming``: micro-batch forms of ingestion and current state.
"""

__version__ = "0.1.0"
