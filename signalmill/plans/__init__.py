"""Multi-stage jobs: log exploration, dashboard refresh, analyst SQL and the end-to-end pipeline."""
