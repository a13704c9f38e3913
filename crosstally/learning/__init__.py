"""Learn from historical comparisons, match labels and settings to suggest new ones."""
