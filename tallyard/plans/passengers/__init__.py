"""Feature engineering, exploratory analysis and survival models for the ship passenger dataset."""
