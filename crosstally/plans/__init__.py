"""Job specifications: plain, validated value objects that describe what to compute and hold no table data."""
