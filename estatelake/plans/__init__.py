"""Multi-step jobs: cleaning feeds, ingesting pages, loading the warehouse."""
