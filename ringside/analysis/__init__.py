"""Server, combat and player analyses built on the data models."""
