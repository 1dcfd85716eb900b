"""Structured Streaming jobs: line intake, micro-batch reconciliation and a
live outcome monitor.

Sources are landing folders into which files named ``<table>*.parquet``
arrive.  Every sink is written per micro-batch into its own
``batch_id=<n>`` folder, staged and renamed into place once; a batch
replayed after a restart finds its folder and adds nothing twice, and no
stored row is ever rewritten.  The checkpoint records which batches are
complete.
"""
