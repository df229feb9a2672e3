"""Home sales jobs: ingestion of crawled pages, cleaning, feature engineering and price models."""
