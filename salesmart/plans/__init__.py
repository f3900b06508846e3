"""Multi-step jobs: the model over a source folder, named jobs, refresh, incremental updates, dashboard."""
