"""Calendar jobs: free intervals and common meeting slots."""
