"""BI serving layer: named datasets, chart queries and reports that combine multiple charts."""
