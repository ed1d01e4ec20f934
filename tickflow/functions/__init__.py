"""Column functions: numbers, times, JSON payloads and record encodings."""
