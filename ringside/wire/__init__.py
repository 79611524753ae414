"""Convert raw broker records into validated events. Shared by batch and streaming queries."""
