"""The warehouse's jobs: ingest, star schema, quality, insights, features, models, evaluation."""
