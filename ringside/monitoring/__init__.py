"""Pipeline health monitoring: delays, throughput, consumer lag, checkpoints and the metric table."""
