"""Marketing jobs: app promotion metrics by channel and ad click fraud filtering."""
