"""Building blocks for long-running jobs: durable checkpoints, iteration and named stages."""
