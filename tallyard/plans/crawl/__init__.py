"""Web crawl jobs: extract HTML elements and tables from paginated reports."""
