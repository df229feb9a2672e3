"""Forum posts: feed loading, word statistics and verdict classifiers."""
