"""Multi-step jobs: extraction runs, model builds and refreshes."""
