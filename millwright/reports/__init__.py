"""Business reports on output, defects, downtime and fleet condition."""
