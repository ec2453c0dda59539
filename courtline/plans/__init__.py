"""Whole jobs (ingest, training, scoring, reports, monitoring, daily run)
and the catalog of named queries over a data folder."""
